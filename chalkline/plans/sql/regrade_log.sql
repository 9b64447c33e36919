-- The logged attempts whose grade differs when they are graded as submissions.
SELECT seq, i.student_id, i.question_id, i.correct AS logged_correct, g.correct AS regraded_correct
FROM interactions i
JOIN (
    WITH submissions AS (SELECT seq AS submission_id, student_id, question_id, student_answer FROM interactions)
    SELECT * FROM ${grade_submissions}
) g ON submission_id = seq
WHERE i.correct <> g.correct

-- The train accuracy of every test answer's student and question, and their blend.
SELECT *, (student + question) / 2 AS blend
FROM (
    SELECT
        answer_id, user_id, is_correct,
        coalesce(s.correct / s.attempts, (SELECT sum(is_correct) / count(*) FROM answers)) AS student,
        coalesce(q.correct / q.attempts, (SELECT sum(is_correct) / count(*) FROM answers)) AS question
    FROM test_answers
    LEFT JOIN ${student_stats} s USING (user_id)
    LEFT JOIN ${question_stats} q USING (question_id)
)

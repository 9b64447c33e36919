-- The exact number of students per subject, which the sketches estimate.
SELECT
    subject_id, count(*) AS n_answers, count(DISTINCT user_id) AS students,
    count(DISTINCT user_id) FILTER (is_correct = 0) AS students_with_errors
FROM answers
JOIN (SELECT DISTINCT question_id, subject_id FROM ${question_subjects}) USING (question_id)
GROUP BY subject_id

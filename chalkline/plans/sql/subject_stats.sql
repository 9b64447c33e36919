-- Question totals pooled under every tag.
SELECT
    subject_id, n_questions, attempts, correct, correct / attempts AS accuracy, 1 - correct / attempts AS difficulty,
    subject_name, parent_id, subject_level
FROM (
    SELECT
        subject_id, count(DISTINCT question_id) AS n_questions,
        count(*) AS attempts, sum(is_correct)::BIGINT AS correct
    FROM answers
    JOIN ${question_subjects} USING (question_id)
    GROUP BY subject_id
)
LEFT JOIN ${typed_subjects} USING (subject_id)

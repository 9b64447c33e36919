-- For every answer, the other train answers of its student in its leaf subject.
SELECT
    split, answer_id, user_id, leaf_subject_id,
    (sum(own) OVER pair - own)::BIGINT AS student_subject_attempts_prior,
    (sum(own * is_correct) OVER pair - own * is_correct) / nullif(student_subject_attempts_prior, 0)
        AS student_subject_accuracy_prior
FROM (
    SELECT *, coalesce(tags[-1], -1) AS leaf_subject_id
    FROM (
        SELECT 'train' AS split, 1 AS own, * FROM answers
        UNION ALL BY NAME
        SELECT 'test' AS split, 0 AS own, * FROM test_answers
    )
    LEFT JOIN ${tag_lists} USING (question_id)
)
WINDOW pair AS (PARTITION BY user_id, leaf_subject_id)

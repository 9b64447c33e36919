-- Totals per student, question and leaf subject, and overall.
SELECT key_type, key_id, count(*) AS attempts, sum(is_correct)::BIGINT AS correct
FROM (
    SELECT
        is_correct,
        unnest(['student', 'question', 'subject', 'overall']) AS key_type,
        unnest([user_id, question_id, coalesce(tags[-1], -1), 0]) AS key_id
    FROM answers
    LEFT JOIN ${tag_lists} USING (question_id)
)
GROUP BY ALL

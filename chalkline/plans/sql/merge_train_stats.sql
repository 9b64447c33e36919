-- The totals of the train and test logs together.
SELECT
    key_type, key_id, sum(attempts)::BIGINT AS attempts, sum(correct)::BIGINT AS correct,
    sum(added)::BIGINT AS added_attempts
FROM (
    SELECT *, 0 AS added FROM ${train_stats}
    UNION ALL
    (WITH answers AS (FROM test_answers) SELECT *, attempts FROM ${train_stats})
)
GROUP BY ALL

-- Accuracy and hint use per skill and band of tries.
SELECT
    skill_id, first_try, 2 * first_try - 1 AS last_try, count(DISTINCT student_id) AS students,
    count(*) AS attempts, avg(correct) AS accuracy, avg(hint_used) AS avg_hint_used
FROM (
    SELECT *, pow(2, floor(log2(row_number() OVER pair)))::BIGINT AS first_try
    FROM interactions
    WINDOW pair AS (PARTITION BY student_id, skill_id ORDER BY attempted_at NULLS LAST, seq)
)
GROUP BY skill_id, first_try

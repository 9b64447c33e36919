-- Pooled accuracy by gender, funding status and birth year.
SELECT
    dimension, cohort, count(DISTINCT user_id) AS students, count(*) AS attempts,
    sum(is_correct)::BIGINT AS correct, avg(is_correct) AS accuracy
FROM (
    SELECT
        user_id, is_correct,
        unnest(['gender', 'premium_pupil', 'birth_year']) AS dimension,
        unnest([coalesce(gender::VARCHAR, 'missing'), coalesce(premium_pupil::VARCHAR, 'missing'), birth_year::VARCHAR])
            AS cohort
    FROM answers
    LEFT JOIN ${student_features} USING (user_id)
)
WHERE cohort IS NOT NULL
GROUP BY ALL

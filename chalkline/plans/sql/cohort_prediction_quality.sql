-- Calibration and ranking quality of the blend per group of students.
SELECT
    dimension, cohort, count(*) AS n_test, avg(is_correct) AS share_correct, avg(blend) AS mean_probability,
    avg(pow(blend - is_correct, 2)) AS brier_score,
    (sum(is_correct * mid_rank) - sum(is_correct) * (sum(is_correct) + 1) / 2)
        / nullif(sum(is_correct) * sum(1 - is_correct), 0) AS auc
FROM (
    SELECT
        *,
        rank() OVER (PARTITION BY dimension, cohort ORDER BY blend)
            + (count(*) OVER (PARTITION BY dimension, cohort, blend) - 1) / 2 AS mid_rank
    FROM (
        UNPIVOT (
            SELECT
                is_correct, blend,
                coalesce(gender::VARCHAR, 'missing') AS gender,
                coalesce(premium_pupil::VARCHAR, 'missing') AS premium_pupil,
                if(user_id IN (SELECT user_id FROM answers), 'known', 'new') AS history
            FROM ${baseline_rates}
            LEFT JOIN student_meta USING (user_id)
        ) ON gender, premium_pupil, history INTO NAME dimension VALUE cohort
    )
)
GROUP BY dimension, cohort

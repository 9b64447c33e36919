-- The area under the ROC curve of the baselines, by the rank-sum formula.
SELECT
    model, sum(is_correct)::BIGINT AS n_positive, sum(1 - is_correct)::BIGINT AS n_negative,
    (sum(is_correct * mid_rank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY model ORDER BY p) + (count(*) OVER (PARTITION BY model, p) - 1) / 2 AS mid_rank
    FROM ${baseline_predictions}
)
GROUP BY model

-- Threshold and probability metrics of the baselines.
SELECT
    model, count(*) AS n_test, avg((prediction = is_correct)::INT) AS accuracy,
    coalesce(avg(is_correct) FILTER (prediction = 1), 0) AS precision_score,
    coalesce(avg(prediction) FILTER (is_correct = 1), 0) AS recall_score,
    coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1,
    avg(-ln(least(greatest(if(is_correct = 1, p, 1 - p), pow(2, -52)), 1 - pow(2, -52)))) AS log_loss,
    avg(pow(p - is_correct, 2)) AS brier_score
FROM ${baseline_predictions}
GROUP BY model

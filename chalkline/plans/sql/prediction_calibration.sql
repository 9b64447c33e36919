-- The baselines' predicted and observed share correct per tenth of probability.
SELECT
    model, greatest(ceil(p * 10), 1)::INT AS bin_no,
    count(*) AS n_test, avg(p) AS mean_probability, avg(is_correct) AS share_correct
FROM ${baseline_predictions}
GROUP BY ALL

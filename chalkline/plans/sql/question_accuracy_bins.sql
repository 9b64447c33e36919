-- Questions by their share of correct answers, binned in whole numbers.
SELECT
    k::INT AS bin_no,
    (10 * k - 10) || '-' || (10 * k) || '%' AS bin_label,
    (SELECT count(*) FROM ${question_stats} WHERE greatest((10 * correct + attempts - 1) // attempts, 1) = k)
        AS n_questions
FROM range(1, 11) bins(k)

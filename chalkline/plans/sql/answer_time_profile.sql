-- Answers overall, per month and per hour of day.
SELECT
    'all' AS grain, 'all' AS bucket,
    count(*) AS n_answers, min(date_answered) AS date_min, max(date_answered) AS date_max
FROM answer_meta
UNION ALL
SELECT grain, bucket, count(*), min(date_answered), max(date_answered)
FROM (
    SELECT
        date_answered, unnest(['month', 'hour']) AS grain,
        unnest([substr(date_answered, 1, 7), substr(date_answered, 12, 2)]) AS bucket
    FROM answer_meta
    WHERE date_answered IS NOT NULL
)
GROUP BY ALL

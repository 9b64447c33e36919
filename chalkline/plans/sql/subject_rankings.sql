-- The ten hardest and the ten easiest subjects with at least 1,000 answers.
SELECT
    ranking,
    row_number() OVER (PARTITION BY ranking ORDER BY direction * accuracy, attempts DESC, subject_id)::INT AS place,
    subject_id, coalesce(subject_name, subject_id::VARCHAR) AS subject_label,
    subject_level, n_questions, attempts, accuracy
FROM (SELECT *, unnest(['hardest', 'easiest']) AS ranking, unnest([1, -1]) AS direction FROM ${subject_stats})
WHERE attempts >= 1000
QUALIFY place <= 10

-- The place of each categorical value among the sorted train values.
WITH given AS (FROM ${category_values}),
codes AS (
    SELECT *, (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code
    FROM (SELECT DISTINCT feature, category FROM given WHERE split = 'train')
)
SELECT
    split, answer_id,
    coalesce(max(code) FILTER (feature = 'gender'), -1) AS gender_code,
    coalesce(max(code) FILTER (feature = 'premium_pupil'), -1) AS premium_pupil_code,
    coalesce(max(code) FILTER (feature = 'correct_answer'), -1) AS correct_answer_code,
    coalesce(max(code) FILTER (feature = 'leaf_subject_id'), -1) AS leaf_subject_code,
    coalesce(max(code) FILTER (feature = 'level1_subject_id'), -1) AS level1_subject_code
FROM given
LEFT JOIN codes USING (feature, category)
GROUP BY split, answer_id

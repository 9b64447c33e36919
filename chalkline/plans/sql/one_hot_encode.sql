-- The indicator slot of each categorical value; values with under 20 train rows share one.
WITH given AS (FROM ${category_values}),
slots AS (
    SELECT
        feature, category,
        dense_rank() OVER (
            ORDER BY
                list_position(
                    ['gender', 'premium_pupil', 'correct_answer', 'leaf_subject_id', 'level1_subject_id'], feature
                ),
                CASE WHEN count(*) >= 20 THEN category END NULLS LAST
        )::INT - 1 AS slot
    FROM given
    WHERE split = 'train'
    GROUP BY feature, category
)
SELECT
    split, answer_id,
    max(slot) FILTER (feature = 'gender') AS gender_slot,
    max(slot) FILTER (feature = 'premium_pupil') AS premium_pupil_slot,
    max(slot) FILTER (feature = 'correct_answer') AS correct_answer_slot,
    max(slot) FILTER (feature = 'leaf_subject_id') AS leaf_subject_slot,
    max(slot) FILTER (feature = 'level1_subject_id') AS level1_subject_slot,
    (SELECT max(slot) + 1 FROM slots) AS n_slots
FROM given
LEFT JOIN slots USING (feature, category)
GROUP BY split, answer_id

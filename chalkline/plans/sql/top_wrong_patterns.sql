-- The ten most frequent wrong options.
SELECT
    row_number() OVER (ORDER BY wrong_count DESC, top_wrong_share_of_wrong DESC, question_id)::INT AS place,
    question_id, answer_value, wrong_count, top_wrong_share_of_wrong, accuracy
FROM ${top_distractor}
QUALIFY place <= 10

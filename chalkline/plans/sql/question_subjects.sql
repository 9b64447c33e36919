-- One row per tag of each question.
SELECT question_id, generate_subscripts(tags, 1)::INT AS tag_no, unnest(tags) AS subject_id
FROM ${tag_lists}

-- Each question's tag count, second tag and last tag.
SELECT
    question_id, len(tags)::INT AS subject_count,
    coalesce(tags[2], -1) AS level1_subject_id, coalesce(tags[-1], -1) AS leaf_subject_id
FROM ${tag_lists}

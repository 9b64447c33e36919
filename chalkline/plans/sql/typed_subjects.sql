-- The subjects with their parent as a number.
SELECT * REPLACE (CASE WHEN regexp_full_match(parent_id, '[0-9]{1,18}') THEN parent_id::BIGINT END AS parent_id)
FROM subject_meta

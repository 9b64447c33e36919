-- Each question's tags as a list; an unreadable list is empty.
SELECT
    question_id,
    CASE
        WHEN len(list_filter(items, lambda x: NOT regexp_full_match(
            x, 'None|-?[0-9]{1,18}(\.[0-9]+)?|"-?[0-9]{1,18}"|''-?[0-9]{1,18}'''
        ))) = 0
        THEN [split_part(trim(x, '"'''), '.', 1)::BIGINT FOR x IN items IF x <> 'None']
        ELSE []
    END AS tags
FROM (
    SELECT question_id, [trim(x, E' \t') FOR x IN string_split(regexp_replace(inside, ',[ \t]*$', ''), ',')] AS items
    FROM (SELECT question_id, regexp_extract(subject_ids, '^[ \t]*\[(.*)\][ \t]*$', 1) AS inside FROM question_meta)
)

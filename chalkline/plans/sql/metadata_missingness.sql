-- The nulls in each student and answer metadata column.
SELECT source_table, field, n_rows - n_filled AS missing_count, (n_rows - n_filled) / nullif(n_rows, 0) AS missing_share
FROM (
    SELECT 'student_meta' AS source_table, (SELECT count(*) FROM student_meta) AS n_rows, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM student_meta) ON COLUMNS(*) INTO NAME field VALUE n_filled)
    UNION ALL
    SELECT 'answer_meta', (SELECT count(*) FROM answer_meta), *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM answer_meta) ON COLUMNS(*) INTO NAME field VALUE n_filled)
)

-- The numeric features, filled and standardised with train statistics.
WITH given AS (FROM ${modeling_table}),
filled AS (
    SELECT * REPLACE (
        coalesce(birth_year, (SELECT median(birth_year) FROM given WHERE split = 'train'), 0) AS birth_year
    )
    FROM given
)
SELECT
    split, answer_id,
    (COLUMNS('prior|count|year|missing') - avg(COLUMNS('prior|count|year|missing')) FILTER (split = 'train') OVER ())
        / coalesce(nullif(stddev_pop(COLUMNS('prior|count|year|missing')) FILTER (split = 'train') OVER (), 0), 1)
FROM filled

-- Each student's demographics, birth year and missing-value flags.
SELECT *, (birth_year IS NULL)::INT AS birth_year_missing, (premium_pupil IS NULL)::INT AS premium_missing
FROM (
    SELECT
        user_id, gender, premium_pupil,
        CASE
            WHEN regexp_matches(date_of_birth, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN year(try_cast(left(date_of_birth, 10) AS DATE))::INT
        END AS birth_year
    FROM student_meta
)

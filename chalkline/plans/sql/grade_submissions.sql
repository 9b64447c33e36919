-- The grade of every distinct, non-blank submission.
SELECT
    submission_id, student_id, question_id, grading, skill_id, student_number, key_number,
    CASE grading
        WHEN 'numeric' THEN coalesce(
            CASE WHEN isinf(student_number) OR isinf(key_number) THEN student_number = key_number END,
            abs(student_number - key_number) <= greatest(1e-2, 1e-9 * greatest(abs(student_number), abs(key_number))),
            false
        )
        WHEN 'multiple_choice' THEN translate(plain[1], '.)', '') = translate(plain[2], '.)', '')
        WHEN 'text' THEN plain[1] = plain[2]
    END::INT AS correct
FROM (
    SELECT
        *,
        CASE
            WHEN bank_pos IS NULL THEN 'unknown_question'
            WHEN plain[3] IN ('numeric', 'multiple_choice') THEN plain[3]
            ELSE 'text'
        END AS grading,
        CASE WHEN grading = 'numeric' THEN numbers[1] END AS student_number,
        CASE WHEN grading = 'numeric' THEN numbers[2] END AS key_number
    FROM (
        SELECT
            *,
            [
                lower(regexp_replace(coalesce(x, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
                FOR x IN [student_answer, answer, answer_type]
            ] AS plain,
            [try_cast(regexp_extract(x, '-?[0-9]+(\.[0-9]+)?') AS DOUBLE) FOR x IN [student_answer, answer]] AS numbers
        FROM (SELECT DISTINCT * FROM submissions)
        LEFT JOIN ${current_questions} USING (question_id)
    ) s
    WHERE plain[1] <> ''
)

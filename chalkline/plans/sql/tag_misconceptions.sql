-- The misconception label and confidence of every bank row; the wording is left out.
SELECT
    bank_pos, question_id,
    [
        'possible_denominator_error', 'possible_fraction_operation_error', 'possible_inverse_operation_error',
        'possible_probability_reasoning_error', 'unknown_misconception'
    ][rule_no] AS misconception_label,
    [75e-2, 65e-2, 6e-1, 6e-1, 3e-1][rule_no] AS confidence
FROM (
    SELECT
        bank_pos, question_id, lower(coalesce(question_text, '')) AS words, lower(skill_id) AS skill,
        CASE
            WHEN regexp_matches(words, 'mean|average') AND len(regexp_extract_all(words, '-?[0-9]+(\.[0-9]+)?')) >= 2
                THEN 1
            WHEN contains(skill, 'fraction') OR contains(words, '/') THEN 2
            WHEN contains(skill, 'equation') OR contains(words, 'solve for x') THEN 3
            WHEN contains(skill, 'probability') OR contains(words, 'probability') THEN 4
            ELSE 5
        END AS rule_no
    FROM question_bank
)

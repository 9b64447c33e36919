-- The tutor's response to every submission without a generator; the wording is left out.
SELECT
    submission_id, student_id, question_id, hint_level, correct,
    CASE correct WHEN 1 THEN 'none' WHEN 0 THEN misconception_label END AS misconception_label,
    CASE correct WHEN 1 THEN 1 WHEN 0 THEN confidence END AS confidence,
    CASE WHEN correct IS NOT NULL THEN false END AS used_llm,
    CASE correct WHEN 1 THEN 'deterministic-correct-feedback' WHEN 0 THEN 'fallback-template' END AS model
FROM ${grade_submissions}
JOIN (SELECT DISTINCT submission_id, hint_level FROM submissions) USING (submission_id)
LEFT JOIN (FROM ${tag_misconceptions} SEMI JOIN ${current_questions} USING (bank_pos)) USING (question_id)

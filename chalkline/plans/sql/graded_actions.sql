-- Every distinct practice action, with the grade of the non-blank submits.
SELECT a.*, g.grading, g.skill_id, g.correct, action_type = 'next' OR coalesce(g.correct = 1, false) AS is_reset
FROM (SELECT DISTINCT * FROM practice_actions) a
LEFT JOIN (
    WITH submissions AS (
        SELECT action_id AS submission_id, student_id, question_id, student_answer
        FROM practice_actions
        WHERE action_type = 'submit'
    )
    SELECT * FROM ${grade_submissions}
) g ON submission_id = action_id

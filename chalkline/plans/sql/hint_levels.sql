-- The hint level at every non-blank submit: one more than the hints since the last reset.
SELECT action_id, session_id, student_id, question_id, (hints + 1)::INT AS hint_level, hints::INT AS hint_used, correct
FROM (
    SELECT *, sum((action_type = 'hint')::INT) OVER stretch AS hints
    FROM (
        SELECT
            *, sum(is_reset::INT) OVER (PARTITION BY session_id ORDER BY acted_at, action_id) - is_reset::INT AS resets
        FROM ${graded_actions}
    )
    WINDOW stretch AS (PARTITION BY session_id, resets ORDER BY acted_at, action_id)
)
WHERE grading IS NOT NULL

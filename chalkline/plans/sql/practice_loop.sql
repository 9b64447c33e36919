-- Each practising student's standing and next question once their graded attempts are logged.
WITH logged AS (
    SELECT
        (SELECT coalesce(max(seq), 0) FROM interactions) + row_number() OVER (ORDER BY acted_at, action_id) AS seq,
        a.student_id, a.question_id, a.skill_id, a.student_answer, a.correct, h.hint_used, acted_at AS attempted_at
    FROM ${graded_actions} a
    JOIN ${hint_levels} h USING (action_id)
    WHERE a.correct IS NOT NULL
),
grown AS (FROM interactions UNION ALL BY NAME FROM logged),
mastered AS (WITH interactions AS (FROM grown) SELECT * FROM ${skill_mastery}),
chosen AS (WITH interactions AS (FROM grown), submissions AS (FROM practice_actions) SELECT * FROM ${recommend_next})
SELECT
    student_id,
    (SELECT count(*) FROM logged l WHERE l.student_id = c.student_id) AS new_attempts,
    (SELECT count(*) FROM grown g WHERE g.student_id = c.student_id) AS total_attempts,
    (SELECT first(m.skill_id ORDER BY mastery, m.skill_id) FROM mastered m WHERE m.student_id = c.student_id)
        AS weakest_skill,
    (SELECT min(mastery) FROM mastered m WHERE m.student_id = c.student_id) AS weakest_mastery,
    tier,
    question_id AS next_question_id
FROM chosen c
WHERE student_id IN (SELECT student_id FROM practice_actions)

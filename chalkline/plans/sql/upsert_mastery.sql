-- Mastery over the logged attempts and the graded submissions together.
WITH combined AS ${old_and_new_attempts}
SELECT *
FROM (WITH interactions AS (FROM combined) SELECT * FROM ${skill_mastery})
JOIN (
    SELECT
        student_id, skill_id,
        CASE WHEN max(seq[1]) = 0 THEN 'kept' WHEN min(seq[1]) = 1 THEN 'inserted' ELSE 'updated' END AS change_type
    FROM combined
    GROUP BY student_id, skill_id
) USING (student_id, skill_id)

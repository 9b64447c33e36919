-- Each student's attempts, numbered in time order.
SELECT
    seq, student_id, skill_id,
    row_number() OVER (PARTITION BY student_id ORDER BY attempted_at NULLS LAST, seq) AS attempt_number,
    correct
FROM interactions

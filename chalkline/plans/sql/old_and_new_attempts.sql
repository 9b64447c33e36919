-- The logged attempts, followed at equal times by the graded submissions.
SELECT [0, seq] AS seq, student_id, question_id, skill_id, correct, hint_used, attempted_at, NULL::DOUBLE AS miss
FROM interactions
UNION ALL
SELECT
    [1, submission_id], g.student_id, g.question_id, skill_id, correct, hint_level - 1, submitted_at,
    abs(student_number - key_number)
FROM ${grade_submissions} g
JOIN (SELECT DISTINCT * FROM submissions) USING (submission_id)
WHERE correct IS NOT NULL

-- Mastery after every attempt.
SELECT *, lag(status) OVER (PARTITION BY student_id, skill_id ORDER BY attempts) AS previous_status
FROM (
    SELECT
        seq, student_id, skill_id, attempts, round_even(score * 1000, 0) / 1000 AS mastery,
        CASE WHEN score >= 8e-1 THEN 'strong' WHEN score >= 6e-1 THEN 'developing' ELSE 'weak' END AS status
    FROM (
        SELECT
            seq, student_id, skill_id, count(*) OVER pair AS attempts,
            65e-2 * (sum(correct) OVER pair / attempts)
                + 25e-2 * (sum(correct) OVER (pair ROWS 4 PRECEDING) / least(attempts, 5))
                + 1e-1 * (1 - least(sum(hint_used) OVER pair / attempts, 3) / 3) AS score
        FROM interactions
        WINDOW pair AS (PARTITION BY student_id, skill_id ORDER BY attempted_at NULLS LAST, seq)
    )
)

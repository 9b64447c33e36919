-- How often wrong attempts are retried and put right, by misconception and hint level.
SELECT
    misconception_label, least(hint_used + 1, 4) AS hint_level, count(*) AS wrong_attempts,
    count(DISTINCT student_id) AS students, count(retry) AS retried, count(*) FILTER (best_later = 1) AS solved_later,
    avg(retry) AS retry_accuracy
FROM (
    SELECT
        *,
        lead(correct) OVER tries AS retry,
        max(correct) OVER (tries ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS best_later
    FROM interactions
    WINDOW tries AS (PARTITION BY student_id, question_id ORDER BY attempted_at NULLS LAST, seq)
)
JOIN ${current_questions} USING (question_id)
JOIN ${tag_misconceptions} USING (question_id, bank_pos)
WHERE correct = 0
GROUP BY ALL

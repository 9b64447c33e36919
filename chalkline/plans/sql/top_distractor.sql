-- Each question's most picked wrong option.
SELECT
    question_id, answer_value::INT AS answer_value, wrong_count, wrong, attempts, accuracy,
    wrong_count / wrong AS top_wrong_share_of_wrong
FROM (SELECT question_id, answer_value, count(*) AS wrong_count FROM answers WHERE is_correct = 0 GROUP BY ALL) picks
JOIN ${question_stats} USING (question_id)
QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY wrong_count DESC, picks.answer_value) = 1

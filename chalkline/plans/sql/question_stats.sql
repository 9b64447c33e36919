-- Attempts, accuracy and difficulty per question.
SELECT *, attempts - correct AS wrong, correct / attempts AS accuracy, 1 - correct / attempts AS difficulty
FROM (SELECT question_id, count(*) AS attempts, sum(is_correct)::BIGINT AS correct FROM answers GROUP BY question_id)

-- Stated confidence beside results, per question.
WITH rated AS (
    SELECT question_id, is_correct, answer_value, confidence, is_correct = 0 AND confidence >= 75 AS is_confident_error
    FROM answers
    JOIN answer_meta USING (answer_id)
    WHERE confidence BETWEEN 0 AND 100
    QUALIFY row_number() OVER (PARTITION BY answer_id ORDER BY date_answered NULLS LAST, confidence) = 1
)
SELECT
    question_id, count(*) AS rated_answers, avg(is_correct) AS accuracy,
    avg(confidence) FILTER (is_correct = 1) AS confidence_when_right,
    avg(confidence) FILTER (is_correct = 0) AS confidence_when_wrong,
    count(*) FILTER (is_confident_error) AS confident_errors,
    (
        SELECT answer_value::INT FROM rated e WHERE e.question_id = r.question_id AND is_confident_error
        GROUP BY answer_value ORDER BY count(*) DESC, answer_value LIMIT 1
    ) AS confident_option
FROM rated r
GROUP BY question_id

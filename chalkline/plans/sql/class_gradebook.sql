-- Each teaching group's result beside the one that its questions predict.
WITH placed AS (
    SELECT group_id, quiz_id, user_id, is_correct, ease
    FROM (SELECT *, avg(is_correct) OVER (PARTITION BY question_id) AS ease FROM answers)
    JOIN answer_meta USING (answer_id)
    QUALIFY row_number() OVER (PARTITION BY answer_id ORDER BY date_answered NULLS LAST, group_id, quiz_id) = 1
),
scores AS (SELECT group_id, avg(is_correct) AS score FROM placed GROUP BY group_id, quiz_id, user_id)
SELECT
    group_id, count(DISTINCT user_id) AS students, count(DISTINCT quiz_id) AS quizzes, count(*) AS attempts,
    avg(is_correct) AS accuracy, (SELECT median(score) FROM scores s WHERE s.group_id = p.group_id) AS median_score,
    avg(ease) AS expected_accuracy
FROM placed p
GROUP BY group_id

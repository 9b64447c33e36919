-- The correlation of each question's results with its students' accuracy on all other questions.
SELECT
    question_id, count(*) AS compared, avg(is_correct) AS accuracy,
    CASE WHEN min(rest) < max(rest) AND min(is_correct) < max(is_correct) THEN corr(is_correct, rest) END
        AS discrimination
FROM (
    SELECT
        question_id, is_correct,
        (sum(is_correct) OVER student - sum(is_correct) OVER pair)
            / nullif(count(*) OVER student - count(*) OVER pair, 0) AS rest
    FROM answers
    WINDOW student AS (PARTITION BY user_id), pair AS (PARTITION BY user_id, question_id)
)
WHERE rest IS NOT NULL
GROUP BY question_id

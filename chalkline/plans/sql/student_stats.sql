-- Attempts and accuracy per student.
SELECT user_id, count(*) AS attempts, sum(is_correct)::BIGINT AS correct, avg(is_correct) AS accuracy
FROM answers
GROUP BY user_id

-- Each question's most frequent key.
SELECT
    question_id, correct_answer::INT AS correct_answer, count(*) AS key_rows,
    sum(count(*)) OVER (PARTITION BY question_id)::BIGINT AS attempts
FROM answers a
GROUP BY question_id, a.correct_answer
QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY count(*) DESC, a.correct_answer) = 1

-- Answers per key and picked option.
SELECT correct_answer::INT AS correct_answer, answer_value::INT AS answer_value, count(*) AS n_answers
FROM answers
GROUP BY ALL

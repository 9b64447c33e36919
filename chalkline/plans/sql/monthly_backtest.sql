-- The blend's quality in each month, with rates from earlier months only.
WITH dated AS (FROM answers JOIN ${answer_months} USING (answer_id)),
past AS (
    SELECT m.answer_month, d.user_id, d.question_id, d.is_correct
    FROM (SELECT DISTINCT answer_month FROM dated) m
    JOIN dated d ON d.answer_month < m.answer_month
),
everyone AS (SELECT answer_month, sum(is_correct) / count(*) AS overall FROM past GROUP BY ALL),
students AS (SELECT answer_month, user_id, sum(is_correct) / count(*) AS student FROM past GROUP BY ALL),
questions AS (SELECT answer_month, question_id, sum(is_correct) / count(*) AS question FROM past GROUP BY ALL)
SELECT
    answer_month, count(*) AS n_answers, avg(((p > 0.5) = (is_correct = 1))::INT) AS accuracy,
    avg(pow(p - is_correct, 2)) AS brier_score,
    count(student) / count(*) AS known_user_share, count(question) / count(*) AS known_question_share
FROM (
    SELECT *, (coalesce(student, overall) + coalesce(question, overall)) / 2 AS p
    FROM dated
    JOIN everyone USING (answer_month)
    LEFT JOIN students USING (answer_month, user_id)
    LEFT JOIN questions USING (answer_month, question_id)
)
GROUP BY answer_month

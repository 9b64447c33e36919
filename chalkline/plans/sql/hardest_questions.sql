-- The ten hardest questions with at least 100 answers.
SELECT
    row_number() OVER (ORDER BY accuracy, attempts DESC, question_id)::INT AS place,
    question_id, attempts, accuracy, difficulty
FROM ${question_stats}
WHERE attempts >= 100
QUALIFY place <= 10

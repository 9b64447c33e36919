-- The most frequent train label as the prediction for every test answer.
SELECT answer_id, is_correct::INT AS is_correct, label::DOUBLE AS probability, label AS prediction
FROM (SELECT *, (SELECT (2 * sum(is_correct) > count(*))::INT FROM answers) AS label FROM test_answers)

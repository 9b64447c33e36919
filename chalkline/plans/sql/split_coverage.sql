-- The share of test rows whose student, question, subject and key the train log knows.
SELECT
    'test' AS split, count(*) AS n_rows, avg(is_correct) AS accuracy,
    avg((user_id IN (SELECT user_id FROM answers))::INT) AS known_user_share,
    avg((question_id IN (SELECT question_id FROM answers))::INT) AS known_question_share,
    avg((coalesce(tags[-1], -1) IN (SELECT key_id FROM ${train_stats} WHERE key_type = 'subject'))::INT)
        AS known_subject_share,
    avg((question_id IN (SELECT question_id FROM ${infer_answer_key}))::INT) AS known_correct_answer_share
FROM test_answers
LEFT JOIN ${tag_lists} USING (question_id)

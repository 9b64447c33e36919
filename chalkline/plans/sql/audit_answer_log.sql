-- The number of answers that fail each check.
SELECT check_name, count(*) AS n_checked, count(*) FILTER (flagged) AS n_flagged
FROM (
    UNPIVOT (
        SELECT
            (is_correct = 1) <> (answer_value = correct_answer) AS label_mismatch,
            count(DISTINCT correct_answer) OVER (PARTITION BY question_id) > 1 AS key_conflict,
            NOT EXISTS (FROM question_meta m WHERE m.question_id = a.question_id) AS no_question_meta,
            NOT EXISTS (FROM student_meta m WHERE m.user_id = a.user_id) AS no_student_meta,
            NOT EXISTS (FROM answer_meta m WHERE m.answer_id = a.answer_id) AS no_answer_meta,
            (SELECT count(*) FROM answer_meta m WHERE m.answer_id = a.answer_id) > 1 AS repeated_answer_meta,
            EXISTS (FROM test_answers t WHERE t.user_id = a.user_id AND t.question_id = a.question_id) AS pair_in_test
        FROM answers a
    ) ON COLUMNS(*) INTO NAME check_name VALUE flagged
)
GROUP BY check_name

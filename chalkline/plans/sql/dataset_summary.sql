-- The answer log in sixteen figures.
SELECT
    (SELECT count(*) FROM answers) AS n_rows,
    (SELECT count(*) FROM ${student_stats}) AS n_students,
    count(*) AS n_questions,
    sum(correct)::BIGINT AS n_correct,
    sum(correct) / sum(attempts) AS overall_accuracy,
    (SELECT quantile_cont(attempts, 0.25) FROM ${student_stats}) AS student_attempt_q1,
    (SELECT quantile_cont(attempts, 0.5) FROM ${student_stats}) AS student_attempt_median,
    (SELECT quantile_cont(attempts, 0.75) FROM ${student_stats}) AS student_attempt_q3,
    quantile_cont(attempts, 0.25) AS question_attempt_q1,
    quantile_cont(attempts, 0.5) AS question_attempt_median,
    quantile_cont(attempts, 0.75) AS question_attempt_q3,
    quantile_cont(accuracy, 0.25) AS question_accuracy_q1,
    quantile_cont(accuracy, 0.5) AS question_accuracy_median,
    quantile_cont(accuracy, 0.75) AS question_accuracy_q3,
    avg((10 * correct < 3 * attempts)::INT) AS questions_below_30_accuracy_share,
    avg((10 * correct > 7 * attempts)::INT) AS questions_above_70_accuracy_share
FROM ${question_stats}

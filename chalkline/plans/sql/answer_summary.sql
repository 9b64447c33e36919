-- How often each option is picked, is the key, and is picked wrongly.
SELECT
    *,
    selected_count / sum(selected_count) OVER () AS selected_share,
    wrong_selected_count / greatest(sum(wrong_selected_count) OVER (), 1) AS wrong_selected_share
FROM (
    SELECT
        o.choice::INT AS answer_value,
        (SELECT count(*) FROM answers a WHERE a.answer_value = o.choice) AS selected_count,
        (SELECT count(*) FROM answers a WHERE a.correct_answer = o.choice) AS correct_answer_count,
        (SELECT count(*) FROM answers a WHERE a.answer_value = o.choice AND a.is_correct = 0) AS wrong_selected_count
    FROM (SELECT answer_value AS choice FROM answers UNION SELECT correct_answer FROM answers) o
)

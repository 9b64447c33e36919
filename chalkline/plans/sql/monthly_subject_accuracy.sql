-- Activity and accuracy per month and subject area.
SELECT
    coalesce(answer_month, 'unknown') AS answer_month, coalesce(tags[2], -1) AS level1_subject_id,
    count(*) AS attempts, count(DISTINCT user_id) AS students, avg(is_correct) AS accuracy
FROM answers
LEFT JOIN ${answer_months} USING (answer_id)
LEFT JOIN ${tag_lists} USING (question_id)
GROUP BY 1, 2

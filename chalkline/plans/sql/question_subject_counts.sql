-- Each answered question's number of tags.
SELECT question_id, subject_count, attempts, accuracy
FROM ${question_stats}
LEFT JOIN ${question_features} USING (question_id)

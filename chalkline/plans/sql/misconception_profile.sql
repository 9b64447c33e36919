-- Wrong attempts per student and misconception.
SELECT
    student_id, misconception_label, count(*) AS wrong_attempts, count(DISTINCT question_id) AS n_questions,
    avg(hint_used) AS avg_hint_used, count(*) / sum(count(*)) OVER (PARTITION BY student_id) AS share_of_wrong
FROM interactions
JOIN ${current_questions} USING (question_id)
JOIN ${tag_misconceptions} USING (question_id, bank_pos)
WHERE correct = 0
GROUP BY student_id, misconception_label

-- Attempts, accuracy and hint use per question and skill.
SELECT question_id, skill_id, count(*) AS attempts, avg(correct) AS accuracy, avg(hint_used) AS avg_hint_used
FROM interactions
GROUP BY ALL

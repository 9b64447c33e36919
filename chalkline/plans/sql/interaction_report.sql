-- The tutor's log in six figures.
SELECT
    count(*) AS n_interactions, count(DISTINCT student_id) AS n_students, count(DISTINCT question_id) AS n_questions,
    count(DISTINCT skill_id) AS n_skills, avg(correct) AS overall_accuracy, avg(hint_used) AS avg_hint_used
FROM interactions

-- Each student's headline figures and skills by status.
SELECT *
FROM (
    SELECT
        student_id, count(*) AS attempts, avg(correct) AS accuracy, avg(hint_used) AS avg_hint_used,
        count(DISTINCT skill_id) AS skills_practiced
    FROM interactions
    GROUP BY ALL
)
JOIN (
    SELECT
        student_id,
        count(*) FILTER (status = 'weak') AS weak_skills,
        count(*) FILTER (status = 'developing') AS developing_skills,
        count(*) FILTER (status = 'strong') AS strong_skills
    FROM ${skill_mastery}
    GROUP BY ALL
) USING (student_id)

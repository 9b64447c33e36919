-- Each student's totals beside their demographics.
SELECT s.*, gender, premium_pupil, birth_year
FROM ${student_stats} s
LEFT JOIN ${student_features} USING (user_id)

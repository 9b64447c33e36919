-- The attempts of students with waiting submissions.
SELECT * FROM interactions WHERE student_id IN (SELECT student_id FROM submissions)

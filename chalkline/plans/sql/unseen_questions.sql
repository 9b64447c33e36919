-- The bank questions left to each student in each practised skill.
SELECT
    p.student_id, p.skill_id,
    count(DISTINCT b.question_id) AS bank_questions,
    count(DISTINCT b.question_id) FILTER (seen.question_id IS NULL) AS unseen_count,
    first(b.question_id ORDER BY difficulty NULLS LAST, bank_pos) FILTER (seen.question_id IS NULL) AS easiest_unseen_id
FROM (SELECT DISTINCT student_id, skill_id FROM interactions) p
LEFT JOIN question_bank b USING (skill_id)
LEFT JOIN (SELECT DISTINCT student_id, question_id FROM interactions) seen
    ON seen.student_id = p.student_id AND seen.question_id = b.question_id
GROUP BY ALL

-- Each student's next question, by trying every bank row. The random choice of tier 4 is left out.
WITH roster AS (SELECT student_id FROM interactions UNION SELECT student_id FROM submissions),
listed AS (
    SELECT student_id, skill_id, row_number() OVER (PARTITION BY student_id ORDER BY mastery, skill_id) AS place
    FROM ${skill_mastery}
    UNION ALL
    SELECT student_id, (SELECT arg_min(skill_id, bank_pos) FROM question_bank), 1
    FROM roster ANTI JOIN interactions USING (student_id)
),
unseen AS (
    SELECT r.student_id, b.*
    FROM roster r
    JOIN LATERAL (
        FROM question_bank q
        WHERE q.question_id NOT IN (SELECT i.question_id FROM interactions i WHERE i.student_id = r.student_id)
    ) b ON true
),
candidates AS (
    SELECT 1 AS tier, * FROM unseen JOIN listed USING (student_id, skill_id)
    UNION ALL BY NAME
    SELECT 2 AS tier, * FROM unseen
    UNION ALL BY NAME
    SELECT 3 AS tier, * FROM question_bank JOIN listed USING (skill_id) WHERE place = 1
    UNION ALL BY NAME
    SELECT 4 AS tier, * FROM roster
)
SELECT student_id, tier, question_id, skill_id, difficulty
FROM candidates
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY tier, place, difficulty NULLS LAST, bank_pos) = 1

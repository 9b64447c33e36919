-- Every subject with the answers whose leaf is it or lies beneath it.
WITH RECURSIVE
links AS (
    SELECT s.subject_id, p.subject_id AS parent
    FROM ${typed_subjects} s
    LEFT JOIN ${typed_subjects} p ON p.subject_id = s.parent_id
),
lineage(subject_id, ancestor) AS (
    SELECT subject_id, subject_id FROM links
    UNION
    SELECT l.subject_id, k.parent FROM lineage l JOIN links k ON k.subject_id = l.ancestor WHERE k.parent IS NOT NULL
),
totals AS (
    SELECT l.ancestor AS subject_id, count(*) AS attempts, sum(is_correct)::BIGINT AS correct
    FROM answers
    JOIN ${tag_lists} USING (question_id)
    JOIN lineage l ON l.subject_id = tags[-1]
    GROUP BY l.ancestor
)
SELECT
    s.subject_id,
    (
        SELECT l.ancestor FROM lineage l JOIN links k ON k.subject_id = l.ancestor
        WHERE l.subject_id = s.subject_id AND k.parent IS NULL
    ) AS root_id,
    (SELECT count(*) - 1 FROM lineage l WHERE l.ancestor = s.subject_id)::INT AS n_descendants,
    coalesce(t.attempts, 0) AS attempts,
    coalesce(t.correct, 0) AS correct,
    t.correct / t.attempts AS accuracy
FROM links s
LEFT JOIN totals t USING (subject_id)

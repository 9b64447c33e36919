-- Each student's leaf subjects from the weakest.
SELECT
    user_id, leaf_subject_id, attempts, correct / attempts AS accuracy,
    sum(correct) OVER subject / sum(attempts) OVER subject AS subject_accuracy,
    row_number() OVER (PARTITION BY user_id ORDER BY correct / attempts, attempts DESC, leaf_subject_id)::INT
        AS weakness_rank
FROM (
    SELECT user_id, tags[-1] AS leaf_subject_id, count(*) AS attempts, sum(is_correct) AS correct
    FROM answers
    JOIN ${tag_lists} USING (question_id)
    WHERE len(tags) > 0
    GROUP BY ALL
)
WINDOW subject AS (PARTITION BY leaf_subject_id)

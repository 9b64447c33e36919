-- Leaf subjects whose questions draw most wrong answers to one option.
SELECT
    leaf AS leaf_subject_id, subject_name,
    count(DISTINCT question_id) AS judged_questions,
    count(DISTINCT question_id) FILTER (trapped) AS trap_questions,
    count(*) FILTER (trapped) AS trap_answers,
    count(DISTINCT user_id) FILTER (trapped) AS students
FROM (
    SELECT
        question_id, user_id, coalesce(tags[-1], -1) AS leaf,
        is_correct = 0
            AND 2 * sum(1 - is_correct) OVER (PARTITION BY question_id, answer_value)
                > sum(1 - is_correct) OVER (PARTITION BY question_id) AS trapped
    FROM answers
    LEFT JOIN ${tag_lists} USING (question_id)
    QUALIFY count(*) OVER (PARTITION BY question_id) >= 100
)
LEFT JOIN subject_meta ON subject_id = leaf
GROUP BY leaf, subject_name
HAVING trap_answers > 0

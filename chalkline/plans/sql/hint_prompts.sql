-- The level, label and policy of every prompt; the wording is left out.
SELECT
    submission_id, question_id, hint_level, misconception_label,
    if(hint_level < 4, 'withhold_answer', 'allow_partial_work') AS reveal_policy
FROM ${tutor_turns}
WHERE correct = 0

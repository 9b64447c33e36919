-- Every answer's five categorical features in long form.
UNPIVOT (
    SELECT split, answer_id, gender, premium_pupil, correct_answer, leaf_subject_id, level1_subject_id
    FROM ${modeling_table}
) ON COLUMNS(* EXCLUDE (split, answer_id)) INTO NAME feature VALUE category

-- The leave-one-out priors of every train answer.
SELECT answer_id, is_correct, COLUMNS('_prior') FROM ${modeling_table} WHERE split = 'train'

-- The priors of every test answer.
SELECT answer_id, is_correct, COLUMNS('_prior') FROM ${modeling_table} WHERE split = 'test'

-- The first bank row of each question id.
SELECT * FROM question_bank QUALIFY bank_pos = min(bank_pos) OVER (PARTITION BY question_id)

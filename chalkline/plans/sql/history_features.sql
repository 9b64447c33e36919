-- The history before every attempt, reading the log student after student.
SELECT
    seq, student_id, question_id, skill_id, correct,
    count(*) OVER student AS prior_attempts,
    coalesce(avg(correct) OVER student, 0.5) AS student_prior_accuracy,
    coalesce(avg(correct) OVER skill, 0.5) AS skill_prior_accuracy,
    coalesce(avg(correct) OVER question, 0.5) AS question_prior_accuracy,
    coalesce(last_value(hint_used) OVER student, 0)::DOUBLE AS hint_used_prev
FROM (SELECT *, row_number() OVER (ORDER BY student_id, attempted_at NULLS LAST, seq) AS place FROM interactions)
WINDOW
    student AS (PARTITION BY student_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    skill AS (PARTITION BY skill_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    question AS (PARTITION BY question_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)

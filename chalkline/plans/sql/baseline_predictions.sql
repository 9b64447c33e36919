-- One row per test answer and prior-rate baseline.
SELECT model, is_correct, p, (p > 0.5)::INT AS prediction
FROM (UNPIVOT (FROM ${baseline_rates}) ON student, question, blend INTO NAME model VALUE p)

-- The month of each dated answer's earliest date.
SELECT answer_id, left(min(date_answered), 7) AS answer_month
FROM answer_meta
WHERE date_answered IS NOT NULL
GROUP BY answer_id

-- Ratings with their gaps filled by the employee's median.
SELECT employee_id, year, coalesce(given, fill) AS rating, given IS NULL AND fill IS NOT NULL AS was_imputed
FROM (
    SELECT employee_id, year, rating AS given,
           if(employee_id IS NULL, NULL, median(rating) OVER (PARTITION BY employee_id)) AS fill
    FROM performance_yearly
)

-- The employees who tie for the top rating of a role and year, under both rating rules.
-- uses: named_employees
WITH rated AS (
    SELECT rating_rule, position_name AS role_name, year, employee_id, rating,
           max(rating) OVER (PARTITION BY rating_rule, position_name, year) AS top_rating
    FROM (SELECT *, unnest(['any', 'valid']) AS rating_rule FROM performance_yearly)
    JOIN named_employees USING (employee_id)
    WHERE position_name IS NOT NULL AND year IS NOT NULL AND rating IS NOT NULL
      AND (rating_rule = 'any' OR rating BETWEEN 1 AND 5)
)
SELECT rating_rule, role_name, year, top_rating,
       count(DISTINCT employee_id) AS rated_count,
       count(DISTINCT employee_id) FILTER (rating = top_rating) AS cohort_size,
       list_sort(list(DISTINCT employee_id) FILTER (rating = top_rating)) AS selected_talent_ids
FROM rated
GROUP BY ALL

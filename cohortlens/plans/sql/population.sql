-- The employees with a valid rating in the latest year.
-- uses: named_employees
SELECT named_employees.*, year, max(rating) AS rating, (max(rating) = 5)::INT AS is_high_performer
FROM named_employees JOIN performance_yearly USING (employee_id)
WHERE year = (SELECT max(year) FROM performance_yearly) AND rating IN (1, 2, 3, 4, 5)
GROUP BY ALL

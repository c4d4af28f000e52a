-- The class means of the members' levels on each work-style scale.
-- uses: clean_papi
SELECT scale_code, avg(level) FILTER (is_high_performer = 1) AS high_mean,
       avg(level) FILTER (is_high_performer = 0) AS other_mean, high_mean - other_mean AS gap
FROM (SELECT employee_id, scale_code, max(score) AS level FROM clean_papi GROUP BY ALL)
JOIN population USING (employee_id)
WHERE starts_with(scale_code, 'Papi_')
GROUP BY scale_code

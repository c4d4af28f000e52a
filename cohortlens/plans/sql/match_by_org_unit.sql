-- Overall rates per directorate, position and grade.
-- uses: final_match_rates, named_employees
SELECT job_vacancy_id, dimension, unit_name, count(*) AS employee_count, avg(final_match_rate) AS mean_rate,
       median(final_match_rate) AS median_rate, max(final_match_rate) AS max_rate
FROM final_match_rates
JOIN (
    SELECT employee_id, unnest(['directorate', 'position', 'grade']) AS dimension,
           unnest([directorate_name, position_name, grade_name]) AS unit_name
    FROM named_employees
) USING (employee_id)
GROUP BY ALL

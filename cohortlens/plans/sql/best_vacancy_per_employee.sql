-- Each employee's best vacancy and their weakest group in it.
-- uses: rounded_match_rates
SELECT employee_id, count(DISTINCT job_vacancy_id) OVER (PARTITION BY employee_id)::INT AS vacancy_count,
       job_vacancy_id, final_match_rate, tgv AS weakest_tgv,
       round(tgv_match_rate::DECIMAL(18, 10), 2)::DOUBLE AS weakest_rate
FROM employees
LEFT JOIN (FROM rounded_match_rates JOIN group_match_rates USING (job_vacancy_id, employee_id)) USING (employee_id)
QUALIFY row_number() OVER (
    PARTITION BY employee_id ORDER BY final_match_rate DESC, job_vacancy_id, weakest_rate, tgv) = 1

-- The 20 best employees per vacancy from outside its cohort.
-- uses: rounded_match_rates, named_employees
SELECT job_vacancy_id,
       row_number() OVER (PARTITION BY job_vacancy_id ORDER BY final_match_rate DESC, employee_id)::INT AS place,
       employee_id, fullname, position_name AS role, grade_name AS grade, final_match_rate, final_data_filled
FROM rounded_match_rates
JOIN named_employees USING (employee_id)
ANTI JOIN cohort_entries USING (job_vacancy_id, employee_id)
QUALIFY place <= 20

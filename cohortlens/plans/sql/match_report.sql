-- Every match of vacancy JV001 beside its group rate and overall rate.
-- uses: rounded_match_rates, named_employees
SELECT employee_id, fullname, directorate_name AS directorate, position_name AS role, grade_name AS grade,
       tgv, tv, sub_tv, baseline_score, user_score,
       round(tv_match_rate::DECIMAL(18, 10), 2)::DOUBLE AS tv_match_rate,
       round(tgv_match_rate::DECIMAL(18, 10), 2)::DOUBLE AS tgv_match_rate,
       final_match_rate, final_data_filled
FROM single_matches
JOIN group_match_rates USING (job_vacancy_id, employee_id, tgv)
JOIN rounded_match_rates USING (job_vacancy_id, employee_id)
JOIN named_employees USING (employee_id)
WHERE job_vacancy_id = 'JV001'

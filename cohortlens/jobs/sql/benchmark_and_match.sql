-- Every employee's rank for every vacancy of the refreshed benchmark table.
-- uses: benchmark_refresh
WITH talent_benchmarks AS (FROM benchmark_refresh)
SELECT job_vacancy_id, employee_id, role_name,
       coalesce(list_contains(selected_talent_ids, employee_id), false) AS in_cohort, final_match_rate,
       rank() OVER (PARTITION BY job_vacancy_id ORDER BY final_match_rate DESC) AS match_rank, final_data_filled
FROM ({{rounded_match_rates}})
JOIN talent_benchmarks USING (job_vacancy_id)
SEMI JOIN employees USING (employee_id)

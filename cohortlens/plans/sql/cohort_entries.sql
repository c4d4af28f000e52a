-- One row per entry of a stored cohort.
SELECT job_vacancy_id, role_name, unnest(selected_talent_ids) AS employee_id,
       generate_subscripts(selected_talent_ids, 1)::INT AS list_pos
FROM talent_benchmarks

-- Cohort entries beside the employees they name.
-- uses: cohort_entries, named_employees
SELECT job_vacancy_id, list_pos, entry.employee_id, person.employee_id IS NOT NULL AS is_known, fullname,
       position_name AS role, coalesce(position_name = role_name, false) AS holds_role
FROM cohort_entries entry LEFT JOIN named_employees person ON entry.employee_id = person.employee_id

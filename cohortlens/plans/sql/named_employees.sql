-- Every employee with the names of their nine organisation attributes.
SELECT employee_id, fullname, nip,
       (SELECT name FROM dim_values WHERE dimension = 'company' AND dim_id = company_id) AS company_name,
       (SELECT name FROM dim_values WHERE dimension = 'area' AND dim_id = area_id) AS area_name,
       (SELECT name FROM dim_values WHERE dimension = 'position' AND dim_id = position_id) AS position_name,
       (SELECT name FROM dim_values WHERE dimension = 'department' AND dim_id = department_id) AS department_name,
       (SELECT name FROM dim_values WHERE dimension = 'division' AND dim_id = division_id) AS division_name,
       (SELECT name FROM dim_values WHERE dimension = 'directorate' AND dim_id = directorate_id) AS directorate_name,
       (SELECT name FROM dim_values WHERE dimension = 'grade' AND dim_id = grade_id) AS grade_name,
       (SELECT name FROM dim_values WHERE dimension = 'education' AND dim_id = education_id) AS education_name,
       (SELECT name FROM dim_values WHERE dimension = 'major' AND dim_id = major_id) AS major_name,
       years_of_service_months
FROM employees

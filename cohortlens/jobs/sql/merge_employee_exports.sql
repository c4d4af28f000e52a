-- The employee table after the newest exported record of each id has replaced or joined it.
-- uses: export_records
WITH newest AS (
    SELECT fields[1] AS employee_id, fields[2] AS fullname, fields[3] AS nip, fields[4]::BIGINT AS company_id,
           fields[5]::BIGINT AS area_id, fields[6]::BIGINT AS position_id, fields[7]::BIGINT AS department_id,
           fields[8]::BIGINT AS division_id, fields[9]::BIGINT AS directorate_id, fields[10]::BIGINT AS grade_id,
           fields[11]::BIGINT AS education_id, fields[12]::BIGINT AS major_id,
           fields[13]::INT AS years_of_service_months
    FROM export_records
    WHERE target_table = 'employees' AND is_record AND fields[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY exported_at DESC NULLS LAST, line_id DESC) = 1
), changed AS (
    FROM newest EXCEPT FROM employees
)
SELECT *, if(employee_id IN (SELECT employee_id FROM employees), 'updated', 'inserted') AS change_type FROM changed
UNION ALL SELECT *, 'unchanged' FROM employees ANTI JOIN changed USING (employee_id)

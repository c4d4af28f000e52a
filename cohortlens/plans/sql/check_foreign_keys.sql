-- Values that point to a parent that does not exist.
WITH used(child_table, child_column, missing_value) AS (
    SELECT 'employees', child_column, dim_id::VARCHAR
    FROM (UNPIVOT employees
          ON company_id, area_id, position_id, department_id, division_id, directorate_id, grade_id,
             education_id, major_id
          INTO NAME child_column VALUE dim_id)
    UNION ALL SELECT 'profiles_psych', 'employee_id', employee_id FROM profiles_psych
    UNION ALL SELECT 'papi_scores', 'employee_id', employee_id FROM papi_scores
    UNION ALL SELECT 'strengths', 'employee_id', employee_id FROM strengths
    UNION ALL SELECT 'performance_yearly', 'employee_id', employee_id FROM performance_yearly
    UNION ALL SELECT 'competencies_yearly', 'employee_id', employee_id FROM competencies_yearly
    UNION ALL SELECT 'competencies_yearly', 'pillar_code', pillar_code FROM competencies_yearly
), parents(child_column, missing_value) AS (
    SELECT dimension || '_id', dim_id::VARCHAR FROM dim_values
    UNION ALL SELECT 'employee_id', employee_id FROM employees
    UNION ALL SELECT 'pillar_code', pillar_code FROM dim_competency_pillars
)
SELECT used.*, count(*) AS row_count
FROM used ANTI JOIN parents USING (child_column, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL

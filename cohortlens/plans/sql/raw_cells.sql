-- For every cell of the four datasets before cleaning, whether it is null.
-- uses: employee_profiles
UNPIVOT (
    SELECT 'employees' AS dataset, COLUMNS(*) IS NULL FROM employee_profiles
    UNION ALL BY NAME SELECT 'competencies' AS dataset, COLUMNS(*) IS NULL
    FROM competencies_yearly LEFT JOIN dim_competency_pillars USING (pillar_code)
    SEMI JOIN population USING (employee_id)
    UNION ALL BY NAME SELECT 'strengths' AS dataset, COLUMNS(*) IS NULL
    FROM strengths SEMI JOIN population USING (employee_id)
    UNION ALL BY NAME SELECT 'papi' AS dataset, COLUMNS(*) IS NULL
    FROM papi_scores SEMI JOIN population USING (employee_id)
) ON COLUMNS(* EXCLUDE (dataset)) INTO NAME column_name VALUE is_null

-- Rows and columns of the four datasets before cleaning.
-- uses: population
SELECT 'employees' AS dataset, count(*) AS row_count, 23 AS column_count FROM population
UNION ALL SELECT 'competencies', count(*), 5 FROM competencies_yearly SEMI JOIN population USING (employee_id)
UNION ALL SELECT 'strengths', count(*), 3 FROM strengths SEMI JOIN population USING (employee_id)
UNION ALL SELECT 'papi', count(*), 3 FROM papi_scores SEMI JOIN population USING (employee_id)

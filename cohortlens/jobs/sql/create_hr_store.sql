-- Rows and columns of each stored table, and of each year of the yearly ones.
SELECT 'performance_yearly' AS table_name, year, count(*) AS row_count, 3 AS column_count
FROM performance_yearly GROUP BY year
UNION ALL SELECT 'competencies_yearly', year, count(*), 4 FROM competencies_yearly GROUP BY year
UNION ALL SELECT 'employees', NULL, count(*), 13 FROM employees
UNION ALL SELECT 'profiles_psych', NULL, count(*), 9 FROM profiles_psych
UNION ALL SELECT 'papi_scores', NULL, count(*), 3 FROM papi_scores
UNION ALL SELECT 'strengths', NULL, count(*), 3 FROM strengths
UNION ALL SELECT 'dim_values', NULL, count(*), 3 FROM dim_values
UNION ALL SELECT 'dim_competency_pillars', NULL, count(*), 2 FROM dim_competency_pillars
UNION ALL SELECT 'map_tgv', NULL, count(*), 6 FROM map_tgv
UNION ALL SELECT 'talent_benchmarks', NULL, count(*), 7 FROM talent_benchmarks

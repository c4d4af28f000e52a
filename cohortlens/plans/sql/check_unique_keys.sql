-- Key values that several rows hold. Joining with || gives null if any part of the key is null.
SELECT table_name, key_columns, key_value, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM (
    SELECT 'employees', 'employee_id', employee_id, t::VARCHAR FROM employees t
    UNION ALL SELECT 'profiles_psych', 'employee_id', employee_id, t::VARCHAR FROM profiles_psych t
    UNION ALL SELECT 'papi_scores', 'employee_id,scale_code', employee_id || '|' || scale_code, t::VARCHAR
              FROM papi_scores t
    UNION ALL SELECT 'strengths', 'employee_id,rank', employee_id || '|' || rank, t::VARCHAR FROM strengths t
    UNION ALL SELECT 'performance_yearly', 'employee_id,year', employee_id || '|' || year, t::VARCHAR
              FROM performance_yearly t
    UNION ALL SELECT 'competencies_yearly', 'employee_id,pillar_code,year',
                     employee_id || '|' || pillar_code || '|' || year, t::VARCHAR
              FROM competencies_yearly t
    UNION ALL SELECT 'dim_values', 'dimension,dim_id', dimension || '|' || dim_id, t::VARCHAR FROM dim_values t
    UNION ALL SELECT 'dim_values', 'dimension,name', dimension || '|' || name, t::VARCHAR FROM dim_values t
    UNION ALL SELECT 'dim_competency_pillars', 'pillar_code', pillar_code, t::VARCHAR FROM dim_competency_pillars t
    UNION ALL SELECT 'map_tgv', 'sub_tv', sub_tv, t::VARCHAR FROM map_tgv t
    UNION ALL SELECT 'talent_benchmarks', 'job_vacancy_id', job_vacancy_id, t::VARCHAR FROM talent_benchmarks t
) keyed(table_name, key_columns, key_value, whole_row)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

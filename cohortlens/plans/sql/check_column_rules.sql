-- Rows, nulls and violations for each required, length and range rule.
SELECT * FROM (
    SELECT 'employees', 'employee_id', 'required', count(*), count(*) - count(employee_id),
           count(*) - count(employee_id) FROM employees
    UNION ALL SELECT 'profiles_psych', 'employee_id', 'required', count(*), count(*) - count(employee_id),
           count(*) - count(employee_id) FROM profiles_psych
    UNION ALL SELECT 'dim_values', 'dim_id', 'required', count(*), count(*) - count(dim_id),
           count(*) - count(dim_id) FROM dim_values
    UNION ALL SELECT 'dim_values', 'name', 'required', count(*), count(*) - count(name),
           count(*) - count(name) FROM dim_values
    UNION ALL SELECT 'dim_competency_pillars', 'pillar_code', 'required', count(*), count(*) - count(pillar_code),
           count(*) - count(pillar_code) FROM dim_competency_pillars
    UNION ALL SELECT 'dim_competency_pillars', 'pillar_label', 'required', count(*), count(*) - count(pillar_label),
           count(*) - count(pillar_label) FROM dim_competency_pillars
    UNION ALL SELECT 'talent_benchmarks', 'job_vacancy_id', 'required', count(*), count(*) - count(job_vacancy_id),
           count(*) - count(job_vacancy_id) FROM talent_benchmarks
    UNION ALL SELECT 'talent_benchmarks', 'role_name', 'required', count(*), count(*) - count(role_name),
           count(*) - count(role_name) FROM talent_benchmarks
    UNION ALL SELECT 'competencies_yearly', 'pillar_code', 'length', count(*), count(*) - count(pillar_code),
           count(*) FILTER (length(pillar_code) > 3) FROM competencies_yearly
    UNION ALL SELECT 'dim_competency_pillars', 'pillar_code', 'length', count(*), count(*) - count(pillar_code),
           count(*) FILTER (length(pillar_code) > 3) FROM dim_competency_pillars
    UNION ALL SELECT 'profiles_psych', 'mbti', 'length', count(*), count(*) - count(mbti),
           count(*) FILTER (length(trim(mbti, ' ')) <> 4) FROM profiles_psych
    UNION ALL SELECT 'profiles_psych', 'disc', 'length', count(*), count(*) - count(disc),
           count(*) FILTER (length(trim(disc, ' ')) <> 2) FROM profiles_psych
    UNION ALL SELECT 'performance_yearly', 'rating', 'range', count(*), count(*) - count(rating),
           count(*) FILTER (rating NOT BETWEEN 1 AND 5) FROM performance_yearly
    UNION ALL SELECT 'competencies_yearly', 'score', 'range', count(*), count(*) - count(score),
           count(*) FILTER (score NOT BETWEEN 1 AND 5) FROM competencies_yearly
    UNION ALL SELECT 'papi_scores', 'score', 'range', count(*), count(*) - count(score),
           count(*) FILTER (score NOT BETWEEN 1 AND 9) FROM papi_scores
    UNION ALL SELECT 'strengths', 'rank', 'range', count(*), count(*) - count(rank),
           count(*) FILTER (rank NOT BETWEEN 1 AND 14) FROM strengths
    UNION ALL SELECT 'profiles_psych', 'iq', 'range', count(*), count(*) - count(*) FILTER (isfinite(iq)),
           count(*) FILTER (isfinite(iq) AND iq NOT BETWEEN 80 AND 140) FROM profiles_psych
) rules(table_name, column_name, rule, row_count, null_count, violation_count)

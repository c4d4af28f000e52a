-- The mean match per group, for the groups in which the vacancy has a baseline.
-- uses: single_matches
WITH available AS (
    SELECT job_vacancy_id, tgv, count(DISTINCT tv)::INT AS total_tv_count
    FROM (FROM numeric_baselines UNION ALL BY NAME FROM categorical_baselines)
    GROUP BY ALL
)
SELECT job_vacancy_id, employee_id, tgv, avg(tv_match_rate) AS tgv_match_rate, count(*) AS match_count,
       count(DISTINCT tv)::INT AS filled_tv_count, total_tv_count
FROM single_matches JOIN available USING (job_vacancy_id, tgv)
GROUP BY ALL

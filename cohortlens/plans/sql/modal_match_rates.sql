-- Overall rates from the numeric matches and those against a modal trait or theme.
-- uses: single_matches
WITH modal AS (
    SELECT job_vacancy_id, tv, pos, tgv, sub_tv AS baseline_score FROM categorical_baselines WHERE is_modal
), kept AS (
    FROM single_matches WHERE pos IS NULL
    UNION ALL FROM single_matches SEMI JOIN modal USING (job_vacancy_id, tv, pos, baseline_score)
), available AS (
    SELECT job_vacancy_id, tgv, true AS has_baseline FROM numeric_baselines
    UNION SELECT job_vacancy_id, tgv, true FROM modal
)
SELECT job_vacancy_id, employee_id, avg(rate) FILTER (has_baseline) AS final_match_rate,
       count(*)::INT AS filled_tgv_count, (SELECT count(DISTINCT tgv)::INT FROM map_tgv) AS total_tgv_count
FROM (SELECT job_vacancy_id, employee_id, tgv, avg(tv_match_rate) AS rate FROM kept GROUP BY ALL)
LEFT JOIN available USING (job_vacancy_id, tgv)
GROUP BY job_vacancy_id, employee_id
HAVING final_match_rate IS NOT NULL

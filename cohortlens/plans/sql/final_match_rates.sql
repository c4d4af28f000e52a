-- The mean of the group rates, with the groups covered.
-- uses: group_match_rates
SELECT job_vacancy_id, employee_id, final_match_rate, filled_tgv_count,
       (SELECT count(DISTINCT tgv)::INT FROM map_tgv) AS total_tgv_count
FROM (SELECT job_vacancy_id, employee_id, avg(tgv_match_rate) AS final_match_rate FROM group_match_rates GROUP BY ALL)
JOIN (SELECT job_vacancy_id, employee_id, count(DISTINCT tgv)::INT AS filled_tgv_count FROM single_matches GROUP BY ALL)
    USING (job_vacancy_id, employee_id)

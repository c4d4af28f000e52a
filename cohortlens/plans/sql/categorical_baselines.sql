-- The traits and themes that each cohort shows at each position.
-- uses: cohort_entries, trait_variables, theme_variables
SELECT job_vacancy_id, tv, pos, sub_tv, tgv, count(*) AS holder_count,
       row_number() OVER (PARTITION BY job_vacancy_id, tv, pos ORDER BY count(*) DESC, sub_tv) = 1 AS is_modal
FROM cohort_entries JOIN (FROM trait_variables UNION ALL BY NAME FROM theme_variables) USING (employee_id)
GROUP BY job_vacancy_id, tv, pos, sub_tv, tgv

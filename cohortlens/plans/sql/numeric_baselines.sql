-- Each cohort's median score per variable.
-- uses: cohort_entries, numeric_variables
SELECT job_vacancy_id, sub_tv, tv, tgv, median(tv_score) AS baseline_score, count(*) AS score_count
FROM cohort_entries JOIN numeric_variables USING (employee_id)
GROUP BY ALL

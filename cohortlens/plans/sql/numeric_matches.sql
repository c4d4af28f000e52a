-- Every score against every cohort's median.
-- uses: numeric_variables, numeric_baselines
SELECT * EXCLUDE (reached),
       CASE WHEN baseline_score = 0 OR reached > 1 THEN 100 WHEN reached < 0 THEN 0 ELSE 100 * reached END
           AS tv_match_rate
FROM (
    SELECT job_vacancy_id, employee_id, tgv, tv, sub_tv, baseline_score, tv_score AS user_score,
           if(is_inverse, 2 - tv_score / nullif(baseline_score, 0), tv_score / nullif(baseline_score, 0)) AS reached
    FROM numeric_variables JOIN numeric_baselines USING (tgv, tv, sub_tv)
)

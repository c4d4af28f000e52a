-- Every cohort theme against every employee's first five.
-- uses: theme_variables, categorical_baselines
SELECT job_vacancy_id, employee_id, tgv, tv, sub_tv, pos, sub_tv AS baseline_score, user_score,
       100 * list_contains(themes, sub_tv)::DOUBLE AS tv_match_rate
FROM (
    SELECT employee_id, tv, list(sub_tv) AS themes, string_agg(sub_tv, ', ' ORDER BY pos) AS user_score
    FROM theme_variables
    GROUP BY ALL
) JOIN categorical_baselines USING (tv)

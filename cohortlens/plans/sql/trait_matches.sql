-- Every trait against the cohorts' traits at its position.
-- uses: trait_variables, categorical_baselines
SELECT job_vacancy_id, employee_id, own.tgv, tv, own.sub_tv, pos, wanted.sub_tv AS baseline_score,
       own.sub_tv AS user_score, 100 * (own.sub_tv = wanted.sub_tv)::DOUBLE AS tv_match_rate
FROM trait_variables own JOIN categorical_baselines wanted USING (tv, pos)

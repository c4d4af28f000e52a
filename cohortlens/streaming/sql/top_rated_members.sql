-- One row per member of each role's cohort of each year.
-- uses: role_cohorts
SELECT role_name, year, unnest(selected_talent_ids) AS employee_id, top_rating, cohort_size
FROM role_cohorts
WHERE rating_rule = 'any'

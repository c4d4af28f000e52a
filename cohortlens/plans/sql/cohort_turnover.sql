-- The overlap of each role's cohorts in consecutive years.
-- uses: role_cohorts
SELECT role_name, later.year,
       len(list_intersect(later.selected_talent_ids, earlier.selected_talent_ids)) AS stayed_count,
       later.cohort_size - stayed_count AS joined_count,
       earlier.cohort_size - stayed_count AS left_count,
       stayed_count / earlier.cohort_size AS retention
FROM role_cohorts later JOIN role_cohorts earlier USING (rating_rule, role_name)
WHERE rating_rule = 'any' AND later.year::BIGINT - earlier.year = 1

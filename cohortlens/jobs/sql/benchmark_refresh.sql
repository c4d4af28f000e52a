-- The benchmark table after all requests that name a vacancy and have a cohort.
-- uses: role_cohorts
WITH effective AS (
    SELECT request.*, selected_talent_ids,
           row_number() OVER (PARTITION BY job_vacancy_id ORDER BY requested_at NULLS FIRST, request_id) AS turn,
           count(*) OVER (PARTITION BY job_vacancy_id) AS turns
    FROM vacancy_requests request
    JOIN role_cohorts cohort ON cohort.role_name = request.role_name AND year = rating_year AND rating_rule = 'any'
    WHERE job_vacancy_id IS NOT NULL
), described AS (
    FROM talent_benchmarks
    UNION ALL BY NAME
    SELECT job_vacancy_id, job_level, role_purpose, requested_at AS created_at
    FROM effective ANTI JOIN talent_benchmarks USING (job_vacancy_id)
    WHERE turn = 1
)
SELECT described.* REPLACE (coalesce(latest.role_name, described.role_name) AS role_name,
                            coalesce(latest.selected_talent_ids, described.selected_talent_ids) AS selected_talent_ids)
FROM described LEFT JOIN (FROM effective WHERE turn = turns) latest USING (job_vacancy_id)

-- The rounded rates that differ between a full run before the load and one after it.
-- uses: load_hr_exports
WITH loaded AS (
    FROM export_records SEMI JOIN (FROM load_hr_exports WHERE status = 'loaded') USING (line_id)
), all_profiles AS (
    FROM profiles_psych
    UNION ALL
    SELECT fields[1], try_cast(fields[2] AS DOUBLE), try_cast(fields[3] AS DOUBLE), fields[4], fields[5], fields[6],
           try_cast(fields[7] AS DOUBLE), try_cast(fields[8] AS INT), try_cast(fields[9] AS INT)
    FROM loaded WHERE target_table = 'profiles_psych'
), all_papi AS (
    FROM papi_scores
    UNION ALL SELECT fields[1], fields[2], try_cast(fields[3] AS INT) FROM loaded WHERE target_table = 'papi_scores'
), all_strengths AS (
    FROM strengths
    UNION ALL SELECT fields[1], try_cast(fields[2] AS INT), fields[3] FROM loaded WHERE target_table = 'strengths'
), rates_after AS (
    WITH profiles_psych AS (FROM all_profiles), papi_scores AS (FROM all_papi), strengths AS (FROM all_strengths)
    FROM ({{rounded_match_rates}})
)
SELECT job_vacancy_id, employee_id, rates_before.final_match_rate AS old_rate,
       rates_after.final_match_rate AS new_rate, if(old_rate IS NULL, 'new', 'moved') AS change_type
FROM ({{rounded_match_rates}}) rates_before FULL JOIN rates_after USING (job_vacancy_id, employee_id)
WHERE old_rate IS DISTINCT FROM new_rate

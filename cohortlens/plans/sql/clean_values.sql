-- The values of the thirteen cleaned numeric columns. The rows of nulls keep empty datasets listed.
-- uses: clean_profiles, clean_papi, clean_competencies, clean_strengths
SELECT 'employees' AS dataset,
       unnest(['years_of_service_months', 'year', 'rating', 'pauli', 'faxtor', 'tiki', 'iq', 'gtq']) AS column_name,
       unnest(numbers) AS value
FROM (
    SELECT [years_of_service_months, year, rating, pauli, faxtor, tiki, clean.iq, clean.gtq] AS numbers
    FROM employee_profiles JOIN clean_profiles clean USING (employee_id)
    UNION ALL SELECT []
)
UNION ALL SELECT 'competencies', unnest(['year', 'filled_score', 'score']), unnest(numbers)
FROM (SELECT [year, filled_score, score] AS numbers FROM clean_competencies UNION ALL SELECT [])
UNION ALL SELECT 'papi', 'score', score FROM (SELECT score FROM clean_papi UNION ALL SELECT NULL)
UNION ALL SELECT 'strengths', 'new_rank', new_rank FROM (SELECT new_rank FROM clean_strengths UNION ALL SELECT NULL)

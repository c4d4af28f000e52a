-- Members by their number of blank work-style scores.
-- uses: population
SELECT null_scores, count(*) AS employee_count, null_scores > 3 AS over_threshold
FROM (
    SELECT count(*) AS null_scores
    FROM papi_scores SEMI JOIN population USING (employee_id)
    WHERE score IS NULL
    GROUP BY employee_id
)
GROUP BY null_scores

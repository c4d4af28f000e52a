-- Work-style scores of the members with at most three blanks, filled with the scale's median.
-- uses: population
WITH kept AS (
    FROM papi_scores SEMI JOIN population USING (employee_id)
    QUALIFY count(*) FILTER (score IS NULL) OVER (PARTITION BY employee_id) <= 3
)
SELECT employee_id, scale_code, coalesce(given, fill) AS score, given IS NULL AND fill IS NOT NULL AS was_imputed
FROM (
    SELECT employee_id, scale_code, score AS given,
           if(scale_code IS NULL, NULL, median(score) OVER (PARTITION BY scale_code)) AS fill
    FROM kept
)

-- The five scales with the greatest lead of high performers.
-- uses: papi_gaps
SELECT row_number() OVER (ORDER BY round(gap, 9) DESC, scale_code)::INT AS place, *
FROM papi_gaps
WHERE gap IS NOT NULL
QUALIFY place <= 5

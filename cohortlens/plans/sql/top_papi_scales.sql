-- The five scales with the highest mean among high performers.
-- uses: papi_gaps
SELECT row_number() OVER (ORDER BY round(high_mean, 9) DESC, scale_code)::INT AS place, * EXCLUDE (gap)
FROM papi_gaps
WHERE high_mean IS NOT NULL
QUALIFY place <= 5

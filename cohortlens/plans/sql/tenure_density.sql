-- A Gaussian kernel density of tenure per class, at 200 points.
-- uses: population
WITH tenures AS (
    SELECT is_high_performer, years_of_service_months / 12 AS t FROM population WHERE t IS NOT NULL
), classes AS (
    SELECT is_high_performer, stddev_samp(t) * pow(count(*), -0.2) AS h, min(t) - 3 * h AS low, max(t) + 3 * h AS high
    FROM tenures
    GROUP BY is_high_performer
    HAVING count(DISTINCT t) > 1
), grid AS (
    SELECT *, low + (high - low) * grid_index / 199 AS tenure_years
    FROM (SELECT *, unnest(range(200))::INT AS grid_index FROM classes)
)
SELECT * REPLACE (if(density < 1e-300, 0, density) AS density)
FROM (
    SELECT is_high_performer, grid_index, tenure_years,
           avg(exp(-pow((tenure_years - t) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM grid JOIN tenures USING (is_high_performer)
    GROUP BY ALL
)

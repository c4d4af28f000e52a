-- Box, whiskers and outliers of each cleaned numeric column.
-- uses: numeric_summary
SELECT dataset, column_name, q1, median_value, q3,
       least(q1, min(value) FILTER (inside)) AS whisker_low,
       greatest(q3, max(value) FILTER (inside)) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM (
    SELECT *, greatest(q1 - value, value - q3) <= 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM clean_values JOIN numeric_summary USING (dataset, column_name)
)
GROUP BY dataset, column_name, q1, median_value, q3

-- Count, mean, deviation, extremes and quartiles of each cleaned numeric column.
-- uses: clean_values
SELECT dataset, column_name, count(value) AS value_count, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       median(value) AS median_value, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM clean_values
GROUP BY ALL

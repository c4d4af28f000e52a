-- Each numeric master column's mean in the two classes.
-- uses: master_values
SELECT feature, avg(value) FILTER (is_high_performer = 1) AS high_mean,
       avg(value) FILTER (is_high_performer = 0) AS other_mean
FROM master_values
GROUP BY ALL

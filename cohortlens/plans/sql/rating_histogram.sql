-- Members per rating.
-- uses: population
SELECT bin_low, bin_low + 1 AS bin_high, count(rating) AS employee_count
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS bin_low) LEFT JOIN population ON rating = bin_low
GROUP BY bin_low

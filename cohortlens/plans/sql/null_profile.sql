-- Missing values before cleaning.
-- uses: raw_cells
SELECT dataset, column_name, count(*) AS row_count, count(*) FILTER (is_null) AS null_count,
       round_even(1000 * null_count / row_count, 0) / 10 AS null_percent
FROM raw_cells
GROUP BY dataset, column_name
HAVING null_count > 0

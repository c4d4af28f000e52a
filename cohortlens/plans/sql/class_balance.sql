-- The sizes of the two classes and their total.
-- uses: population
SELECT *, 100 * employee_count / (SELECT nullif(count(*), 0) FROM population) AS percent
FROM (
    SELECT 'high' AS segment, count(*) AS employee_count FROM population WHERE rating = 5
    UNION ALL SELECT 'other', count(*) FROM population WHERE rating < 5
    UNION ALL SELECT 'total', count(*) FROM population
)

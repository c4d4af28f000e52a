-- The rating table after the newest exported rating of each key has replaced the stored ones.
-- uses: export_records
WITH newest AS (
    SELECT fields[1] AS employee_id, fields[2]::INT AS year, fields[3]::INT AS rating, line_id AS source_line_id
    FROM export_records
    WHERE target_table = 'performance_yearly' AND is_record AND fields[1] IS NOT NULL AND fields[2] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id, year ORDER BY exported_at DESC NULLS LAST, line_id DESC) = 1
)
FROM newest
UNION ALL SELECT *, NULL FROM performance_yearly ANTI JOIN newest USING (employee_id, year)

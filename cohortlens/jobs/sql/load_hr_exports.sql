-- The status of every export line.
-- uses: export_records
WITH checked AS (
    SELECT line_id, target_table, if(is_record, fields[1], NULL) AS employee_id,
           CASE WHEN NOT is_record THEN NULL
                WHEN target_table IN ('employees', 'profiles_psych') THEN fields[1:1]
                WHEN target_table = 'papi_scores' THEN fields[1:2]
                WHEN target_table = 'competencies_yearly' THEN [fields[1], fields[2], fields[3]::INT::VARCHAR]
                ELSE [fields[1], fields[2]::INT::VARCHAR] END AS row_key,
           CASE WHEN is_header THEN 'header'
                WHEN NOT is_record THEN 'malformed'
                WHEN target_table IN ('employees', 'profiles_psych') AND fields[1] IS NULL THEN 'invalid'
                WHEN target_table = 'competencies_yearly' AND length(fields[2]) > 3 THEN 'invalid'
                WHEN target_table = 'competencies_yearly' AND fields[2] IS NOT NULL
                     AND fields[2] NOT IN (SELECT pillar_code FROM dim_competency_pillars) THEN 'orphan'
                WHEN line_id IN (
                    SELECT line_id
                    FROM (SELECT line_id, try_cast(unnest(fields[4:12]) AS BIGINT) AS dim_id,
                                 unnest(['company', 'area', 'position', 'department', 'division', 'directorate',
                                         'grade', 'education', 'major']) AS dimension
                          FROM export_records WHERE target_table = 'employees' AND is_record)
                    ANTI JOIN dim_values USING (dimension, dim_id)
                    WHERE dim_id IS NOT NULL) THEN 'orphan' END AS fault
    FROM export_records
), linked AS (
    SELECT * REPLACE (coalesce(fault, CASE WHEN employee_id IS NOT NULL AND employee_id NOT IN (
        SELECT employee_id FROM employees
        UNION ALL SELECT employee_id FROM checked WHERE target_table = 'employees' AND fault IS NULL
    ) THEN 'orphan' END) AS fault)
    FROM checked
), stored(target_table, row_key, is_stored) AS (
    SELECT 'employees', [employee_id], true FROM employees
    UNION SELECT 'profiles_psych', [employee_id], true FROM profiles_psych
    UNION SELECT 'papi_scores', [employee_id, scale_code], true FROM papi_scores
    UNION SELECT 'strengths', [employee_id, rank::VARCHAR], true FROM strengths
    UNION SELECT 'performance_yearly', [employee_id, year::VARCHAR], true FROM performance_yearly
    UNION SELECT 'competencies_yearly', [employee_id, pillar_code, year::VARCHAR], true FROM competencies_yearly
)
SELECT line_id, target_table, employee_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN list_count(row_key) < len(row_key) THEN 'loaded'
            WHEN is_stored OR line_id > min(line_id) OVER (PARTITION BY target_table, row_key, fault) THEN 'duplicate'
            ELSE 'loaded' END AS status
FROM linked LEFT JOIN stored USING (target_table, row_key)

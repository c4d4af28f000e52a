-- Missing values after cleaning.
-- uses: master_dataset, clean_strengths
SELECT dataset, column_name, count(*) AS row_count, count(*) FILTER (is_null) AS null_count,
       round_even(1000 * null_count / row_count, 0) / 10 AS null_percent
FROM (
    UNPIVOT (
        SELECT 'master' AS dataset, COLUMNS(*) IS NULL FROM master_dataset
        UNION ALL BY NAME SELECT 'competencies' AS dataset, COLUMNS(*) IS NULL FROM clean_competencies
        UNION ALL BY NAME SELECT 'strengths' AS dataset, COLUMNS(*) IS NULL FROM clean_strengths
        UNION ALL BY NAME SELECT 'papi' AS dataset, COLUMNS(*) IS NULL FROM clean_papi
    ) ON COLUMNS(* EXCLUDE (dataset)) INTO NAME column_name VALUE is_null
)
GROUP BY dataset, column_name
HAVING null_count > 0

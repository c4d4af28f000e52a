-- Pearson's r of every two numeric master columns, over the members who have both.
-- uses: master_cells
WITH cells AS (
    FROM master_cells
    WHERE feature NOT IN ('disc_Dominance', 'disc_Influence', 'disc_Steadiness', 'disc_Compliance')
), pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM cells a JOIN cells b ON a.employee_id IS NOT DISTINCT FROM b.employee_id AND a.feature < b.feature
)
SELECT feature_a, feature_b,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN if(abs(corr(x, y)) < 1e-9, 0, corr(x, y)) END AS correlation,
       count(x) AS pair_count
FROM pairs
GROUP BY ALL

-- The class means of the members' levels in each pillar.
-- uses: clean_competencies
SELECT pillar_code, avg(level) FILTER (is_high_performer = 1) AS high_mean,
       avg(level) FILTER (is_high_performer = 0) AS other_mean, high_mean - other_mean AS gap
FROM (SELECT employee_id, pillar_code, avg(score) AS level FROM clean_competencies GROUP BY ALL)
JOIN population USING (employee_id)
WHERE pillar_code IS NOT NULL AND level IS NOT NULL
GROUP BY pillar_code

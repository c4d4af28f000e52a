-- The distinct themes of each member.
-- uses: population
SELECT DISTINCT employee_id, is_high_performer, theme
FROM strengths JOIN population USING (employee_id)
WHERE theme IS NOT NULL

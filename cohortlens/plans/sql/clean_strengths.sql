-- The members' themes, renumbered without gaps.
-- uses: population
SELECT employee_id, theme, rank AS old_rank,
       if(rank IS NULL, NULL, row_number() OVER (PARTITION BY employee_id ORDER BY rank NULLS LAST, theme))::INT
           AS new_rank
FROM strengths SEMI JOIN population USING (employee_id)
WHERE theme IS NOT NULL

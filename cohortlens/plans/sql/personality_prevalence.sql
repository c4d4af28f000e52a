-- The percentage of each class with each personality flag.
-- uses: personality_flags
WITH flags AS (
    FROM personality_flags JOIN (SELECT employee_id, is_high_performer FROM population) USING (employee_id)
)
SELECT *
FROM (SELECT 100 * avg(COLUMNS('^(mbti|disc)_')) FROM flags WHERE is_high_performer = 1)
     UNPIVOT INCLUDE NULLS (high_percent FOR feature IN (COLUMNS(*)))
JOIN (
    FROM (SELECT 100 * avg(COLUMNS('^(mbti|disc)_')) FROM flags WHERE is_high_performer = 0)
         UNPIVOT INCLUDE NULLS (other_percent FOR feature IN (COLUMNS(*)))
) USING (feature)

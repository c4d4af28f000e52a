-- Competency scores after filling the gaps, and after then replacing what is out of range.
-- uses: population
WITH filled AS (
    SELECT employee_id, year, pillar_code,
           coalesce(score, median(score) FILTER (pillar_code IS NOT NULL) OVER (PARTITION BY pillar_code))
               AS filled_score,
           if(filled_score BETWEEN 1 AND 5, filled_score, NULL) AS in_range
    FROM competencies_yearly SEMI JOIN population USING (employee_id)
)
SELECT employee_id, year, pillar_code, pillar_label, filled_score,
       coalesce(in_range, median(in_range) FILTER (pillar_code IS NOT NULL) OVER (PARTITION BY pillar_code)) AS score
FROM filled LEFT JOIN dim_competency_pillars USING (pillar_code)

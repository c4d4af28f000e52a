-- The five commonest personality types per class.
-- uses: personality_flags
SELECT is_high_performer, row_number() OVER (PARTITION BY is_high_performer ORDER BY count(*) DESC, mbti)::INT AS place,
       mbti, count(*) AS employee_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY is_high_performer) AS percent
FROM personality_flags JOIN population USING (employee_id)
WHERE mbti <> 'UNKNOWN'
GROUP BY is_high_performer, mbti
QUALIFY place <= 5

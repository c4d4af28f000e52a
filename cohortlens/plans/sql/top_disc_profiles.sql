-- The five commonest behaviour styles per class.
-- uses: population
SELECT is_high_performer,
       row_number() OVER (PARTITION BY is_high_performer ORDER BY count(*) DESC, disc_word)::INT AS place,
       disc_word, count(*) AS employee_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY is_high_performer) AS percent
FROM profiles_psych JOIN population USING (employee_id)
WHERE disc_word IS NOT NULL
GROUP BY is_high_performer, disc_word
QUALIFY place <= 5

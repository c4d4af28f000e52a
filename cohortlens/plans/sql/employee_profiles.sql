-- The population with its raw test results.
-- uses: population
SELECT population.* EXCLUDE (is_high_performer),
       if(isfinite(pauli), pauli, NULL) AS pauli, if(isfinite(faxtor), faxtor, NULL) AS faxtor,
       disc, disc_word, mbti, if(isfinite(iq), iq, NULL) AS iq, gtq, tiki
FROM population LEFT JOIN profiles_psych USING (employee_id)

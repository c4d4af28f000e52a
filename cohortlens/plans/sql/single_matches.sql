-- The three kinds of match, with their scores as text.
-- uses: numeric_matches, trait_matches, strength_matches
SELECT * REPLACE (regexp_replace(printf('%.6f', baseline_score), '\.?0*$', '') AS baseline_score,
                  regexp_replace(printf('%.6f', user_score), '\.?0*$', '') AS user_score)
FROM numeric_matches
UNION ALL BY NAME FROM trait_matches
UNION ALL BY NAME FROM strength_matches

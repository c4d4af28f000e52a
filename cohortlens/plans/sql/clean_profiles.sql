-- Cognitive scores and personality codes with their gaps filled.
-- uses: employee_profiles
WITH by_major AS (
    SELECT *, coalesce(iq, if(major_name IS NULL, NULL, median(iq) OVER (PARTITION BY major_name))) AS filled_iq,
           regexp_extract_all(disc_word, '[^-\t-\r\x{85}\pZ]+') AS words
    FROM employee_profiles
)
SELECT employee_id,
       coalesce(filled_iq, median(filled_iq) OVER ()) AS iq,
       coalesce(gtq, median(gtq) OVER ()) AS gtq,
       coalesce(mbti, 'Unknown') AS mbti,
       coalesce(disc, upper(list_reduce(words, lambda letters, word: letters || word[1], ''))) AS disc
FROM by_major

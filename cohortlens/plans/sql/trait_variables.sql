-- The traits that the letters of the two personality codes stand for.
WITH letters(code_column, code_length, pos, letter, sub_tv) AS (
    VALUES ('mbti', 4, 1, 'E', 'Extraversion'), ('mbti', 4, 1, 'I', 'Introversion'),
           ('mbti', 4, 2, 'S', 'Sensing'), ('mbti', 4, 2, 'N', 'Intuition'),
           ('mbti', 4, 3, 'T', 'Thinking'), ('mbti', 4, 3, 'F', 'Feeling'),
           ('mbti', 4, 4, 'J', 'Judging'), ('mbti', 4, 4, 'P', 'Perceiving'),
           ('disc', 2, 1, 'D', 'Dominance'), ('disc', 2, 1, 'I', 'Influence'),
           ('disc', 2, 1, 'S', 'Steadiness'), ('disc', 2, 1, 'C', 'Compliance'),
           ('disc', 2, 2, 'D', 'Dominance'), ('disc', 2, 2, 'I', 'Influence'),
           ('disc', 2, 2, 'S', 'Steadiness'), ('disc', 2, 2, 'C', 'Compliance')
), codes AS (
    SELECT employee_id, unnest(['mbti', 'disc']) AS code_column, trim(unnest([mbti, disc]), ' ') AS code
    FROM profiles_psych
)
SELECT employee_id, code_column, pos, tv, sub_tv, tgv
FROM codes JOIN letters USING (code_column) JOIN map_tgv USING (sub_tv)
WHERE length(code) = code_length AND upper(code[pos]) = letter

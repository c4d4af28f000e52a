-- The two personality codes as indicator columns.
-- uses: clean_profiles
SELECT employee_id, mbti,
       (mbti LIKE 'E___')::INT AS mbti_Extraversion, (mbti LIKE 'I___')::INT AS mbti_Introversion,
       (mbti LIKE '_S__')::INT AS mbti_Sensing, (mbti LIKE '_N__')::INT AS mbti_Intuition,
       (mbti LIKE '__T_')::INT AS mbti_Thinking, (mbti LIKE '__F_')::INT AS mbti_Feeling,
       (mbti LIKE '___J')::INT AS mbti_Judging, (mbti LIKE '___P')::INT AS mbti_Perceiving,
       (disc LIKE 'D%')::INT AS disc_Dominance_1, (disc LIKE 'I%')::INT AS disc_Influence_1,
       (disc LIKE 'S%')::INT AS disc_Steadiness_1, (disc LIKE 'C%')::INT AS disc_Compliance_1,
       (disc LIKE '_D%')::INT AS disc_Dominance_2, (disc LIKE '_I%')::INT AS disc_Influence_2,
       (disc LIKE '_S%')::INT AS disc_Steadiness_2, (disc LIKE '_C%')::INT AS disc_Compliance_2,
       (disc_Dominance_1 + disc_Dominance_2) / 2 AS disc_Dominance,
       (disc_Influence_1 + disc_Influence_2) / 2 AS disc_Influence,
       (disc_Steadiness_1 + disc_Steadiness_2) / 2 AS disc_Steadiness,
       (disc_Compliance_1 + disc_Compliance_2) / 2 AS disc_Compliance
FROM (
    SELECT employee_id,
           upper(regexp_replace(coalesce(COLUMNS(['mbti', 'disc']), ''),
                                '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS '\0'
    FROM clean_profiles
)

-- Valid test and work-style scores with their place in the variable map.
WITH scores AS (
    SELECT employee_id, unnest(['IQ', 'GTQ', 'TIKI', 'Pauli']) AS tv, NULL AS scale_code,
           unnest([if(iq BETWEEN 80 AND 140, iq, NULL), gtq, tiki, pauli]) AS tv_score
    FROM profiles_psych
    UNION ALL
    SELECT employee_id, 'PAPI', scale_code, score FROM papi_scores WHERE score BETWEEN 1 AND 9
)
SELECT employee_id, tv, sub_tv, tgv, tv_score,
       coalesce(lower(trim(note, ' ')) = 'inverse scale', false) AS is_inverse
FROM scores JOIN map_tgv USING (tv)
WHERE employee_id IS NOT NULL AND isfinite(tv_score) AND (tv <> 'PAPI' OR scale_code = sub_tv)

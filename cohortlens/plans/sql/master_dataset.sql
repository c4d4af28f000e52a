-- One wide row per member.
-- uses: personality_flags, clean_papi, clean_competencies
WITH scales AS (
    PIVOT clean_papi
    ON scale_code IN ('Papi_01', 'Papi_02', 'Papi_03', 'Papi_04', 'Papi_05', 'Papi_06', 'Papi_07', 'Papi_08',
                      'Papi_09', 'Papi_10', 'Papi_11', 'Papi_12', 'Papi_13', 'Papi_14', 'Papi_15', 'Papi_16',
                      'Papi_17', 'Papi_18', 'Papi_19', 'Papi_20')
    USING max(score) GROUP BY employee_id
), themes AS (
    SELECT employee_id, (COLUMNS(* EXCLUDE (employee_id)) > 0)::INT AS 'strength_\0'
    FROM (
        PIVOT (FROM strengths WHERE theme IS NOT NULL)
        ON theme IN ('Anchor', 'Architect', 'Beacon', 'Bridge', 'Builder', 'Cartographer', 'Compass', 'Curator',
                     'Diplomat', 'Drifter', 'Envoy', 'Finisher', 'Forager', 'Gardener', 'Guardian', 'Herald',
                     'Host', 'Igniter', 'Inventor', 'Juggler', 'Keeper', 'Lantern', 'Mender', 'Mentor',
                     'Navigator', 'Pacer', 'Pilot', 'Ranger', 'Scholar', 'Scout', 'Sculptor', 'Sentinel',
                     'Sprinter', 'Steward', 'Tinkerer', 'Voyager', 'Weaver')
        USING count(*) GROUP BY employee_id
    )
), pillars AS (
    SELECT employee_id, COLUMNS(* EXCLUDE (employee_id)) AS 'comp_\0',
           list_avg([*COLUMNS(* EXCLUDE (employee_id))]) AS competency_avg
    FROM (
        PIVOT clean_competencies
        ON pillar_code IN ('ADP', 'CLB', 'CRF', 'CUS', 'DLV', 'GUI', 'JDG', 'LRN', 'OWN', 'PLN')
        USING avg(score) GROUP BY employee_id
    )
)
SELECT population.*, raw.pauli, raw.faxtor, clean.disc, raw.disc_word, flags.mbti, clean.iq, clean.gtq, raw.tiki,
       scales.* EXCLUDE (employee_id), themes.* EXCLUDE (employee_id), pillars.* EXCLUDE (employee_id),
       flags.* EXCLUDE (employee_id, mbti), population.years_of_service_months / 12 AS tenure_years
FROM population
JOIN employee_profiles raw USING (employee_id)
JOIN clean_profiles clean USING (employee_id)
JOIN personality_flags flags USING (employee_id)
LEFT JOIN scales USING (employee_id)
LEFT JOIN themes USING (employee_id)
LEFT JOIN pillars USING (employee_id)

-- The master table's numeric columns as one row per member and column, nulls included.
-- An added row of nulls keeps the columns listed when there are no members.
-- uses: master_dataset
FROM (
    SELECT employee_id,
           COLUMNS('^(pauli|faxtor|iq|gtq|tiki|year|rating|is_high_performer|years_of_service_months|tenure_years'
                   '|competency_avg|(Papi|strength|comp|mbti|disc)_[A-Z0-9].*)$')::DOUBLE
    FROM (FROM master_dataset UNION ALL BY NAME SELECT NULL AS employee_id)
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (employee_id))))

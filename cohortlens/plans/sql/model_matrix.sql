-- The features without gaps, and with categories as codes in sorted order.
-- uses: master_dataset
WITH measured AS (
    SELECT employee_id, pauli, faxtor, iq, gtq, tiki, years_of_service_months, COLUMNS('^comp_'),
           COLUMNS('^(mbti|disc)_[A-Z]'), COLUMNS('^strength_')
    FROM master_dataset
), filled AS (
    SELECT employee_id,
           coalesce(COLUMNS(* EXCLUDE (employee_id)), median(COLUMNS(* EXCLUDE (employee_id))) OVER (), 0) AS '\0'
    FROM measured
), coded AS (
    SELECT employee_id, (dense_rank() OVER (ORDER BY coalesce(COLUMNS(* EXCLUDE (employee_id)), 'None')) - 1)::INT AS '\0'
    FROM (
        SELECT employee_id, grade_name, education_name, directorate_name, division_name, department_name, area_name
        FROM master_dataset
    )
)
SELECT *
FROM (SELECT employee_id, is_high_performer FROM population) JOIN filled USING (employee_id) JOIN coded USING (employee_id)

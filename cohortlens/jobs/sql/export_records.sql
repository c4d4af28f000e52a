-- Every export line with its unquoted fields, and whether it is a header or a well-formed record.
-- In a layout, s is a string, i an int, l a bigint and d a double.
WITH layouts(target_table, layout, header) AS (
    VALUES ('employees', 'sssllllllllli',
            'employee_id,fullname,nip,company_id,area_id,position_id,department_id,division_id,'
            'directorate_id,grade_id,education_id,major_id,years_of_service_months'),
           ('profiles_psych', 'sddsssdii', 'employee_id,pauli,faxtor,disc,disc_word,mbti,iq,gtq,tiki'),
           ('papi_scores', 'ssi', 'employee_id,scale_code,score'),
           ('strengths', 'sis', 'employee_id,rank,theme'),
           ('performance_yearly', 'sii', 'employee_id,year,rating'),
           ('competencies_yearly', 'ssii', 'employee_id,pillar_code,year,score')
), pieces AS (
    SELECT *, regexp_extract_all(',' || csv_line, ',("(?:[^"]|"")*"|[^",]*)') AS pieces,
           list_transform(pieces, lambda piece:
               nullif(if(piece[2] = '"', replace(piece[3:-2], '""', '"'), piece[2:]), '')) AS fields
    FROM hr_export_lines LEFT JOIN layouts USING (target_table)
)
SELECT line_id, target_table, exported_at, fields, coalesce(csv_line = header, false) AS is_header,
       coalesce(array_to_string(pieces, '') = ',' || csv_line AND len(fields) = length(layout)
                AND list_bool_and(list_transform(fields, lambda field, place: field IS NULL OR CASE layout[place]
                    WHEN 'i' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INT) IS NOT NULL
                    WHEN 'l' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
                    WHEN 'd' THEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')
                                  AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
                    ELSE true END)), false) AS is_record
FROM pieces

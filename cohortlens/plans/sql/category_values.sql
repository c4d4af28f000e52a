-- Each member's category under the six organisation attributes, and under every flag with null as 0.
-- uses: master_values
SELECT 'categorical' AS kind, feature, category, is_high_performer
FROM (UNPIVOT population
      ON grade_name, education_name, directorate_name, division_name, department_name, area_name
      INTO NAME feature VALUE category)
UNION ALL
SELECT 'binary', feature, coalesce(value, 0)::VARCHAR, is_high_performer
FROM master_values
WHERE regexp_matches(feature, '^(mbti|disc|strength)_')

-- Unimputed cognitive scores by four attributes.
-- uses: employee_profiles
SELECT measure, dimension, group_name, count(value) AS value_count, median(value) AS median_value,
       stddev_samp(value) AS stddev_value
FROM (
    SELECT measure, value, unnest(['grade', 'education', 'department', 'major']) AS dimension,
           unnest([grade_name, education_name, department_name, major_name]) AS group_name
    FROM (SELECT *, unnest(['iq', 'gtq']) AS measure, unnest([iq, gtq]) AS value FROM employee_profiles)
)
WHERE group_name IS NOT NULL
GROUP BY ALL

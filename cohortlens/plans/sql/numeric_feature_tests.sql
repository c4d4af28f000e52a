-- The numeric tests of test results, tenure and competencies.
-- uses: numeric_test_results
SELECT * EXCLUDE (role_name, employee_count)
FROM numeric_test_results
WHERE role_name IS NULL AND NOT starts_with(feature, 'Papi_')

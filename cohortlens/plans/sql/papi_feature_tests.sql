-- The numeric tests of the work-style scales.
-- uses: numeric_test_results
SELECT * EXCLUDE (role_name, employee_count)
FROM numeric_test_results
WHERE role_name IS NULL AND starts_with(feature, 'Papi_')

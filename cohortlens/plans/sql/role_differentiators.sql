-- The numeric tests within each role.
-- uses: numeric_test_results
SELECT role_name, feature, employee_count, correlation, p_value, significant, mean_diff, cohens_d
FROM numeric_test_results
WHERE role_name IS NOT NULL AND NOT starts_with(feature, 'Papi_')

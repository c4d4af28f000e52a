-- Members per attribute, category and class, with the attribute's test.
-- uses: chi_square_tests
SELECT feature, category, is_high_performer, count(*) AS employee_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY feature, is_high_performer) AS class_percent,
       chi2, p_value, significant
FROM category_values JOIN chi_square_tests USING (kind, feature)
WHERE kind = 'categorical'
GROUP BY feature, category, is_high_performer, chi2, p_value, significant

-- The tests of the organisation attributes that at least 30 members have.
-- uses: chi_square_tests
SELECT feature, chi2, p_value, significant, sqrt(chi2 / nullif(n * (least(categories, classes) - 1), 0)) AS cramers_v
FROM chi_square_tests
WHERE kind = 'categorical' AND n >= 30

-- The test of each organisation attribute.
-- uses: chi_square_tests
SELECT feature, chi2, p_value, significant FROM chi_square_tests WHERE kind = 'categorical'

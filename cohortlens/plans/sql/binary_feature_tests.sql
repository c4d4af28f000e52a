-- The tests of the flags with a two-by-two table and at least 30 values.
-- uses: chi_square_tests
SELECT feature, chi2, p_value, significant,
       avg(value) FILTER (is_high) AS high_performer_prevalence,
       avg(value) FILTER (NOT is_high) AS other_prevalence,
       high_performer_prevalence - other_prevalence AS prevalence_diff,
       count(*) FILTER (is_high AND holds) * count(*) FILTER (NOT is_high AND NOT holds)
           / nullif(count(*) FILTER (is_high AND NOT holds) * count(*) FILTER (NOT is_high AND holds), 0) AS odds_ratio
FROM (
    SELECT feature, value, is_high_performer = 1 AS is_high,
           coalesce(value, 0) = max(value) OVER (PARTITION BY feature) AS holds
    FROM master_values
) JOIN chi_square_tests USING (feature)
WHERE kind = 'binary' AND categories = 2 AND classes = 2
GROUP BY feature, chi2, p_value, significant
HAVING count(value) >= 30

-- The numeric tests of every measured feature, over everyone (null role_name) and within each role.
-- uses: master_values
WITH measured AS (
    FROM master_values
    WHERE regexp_full_match(feature, 'pauli|faxtor|iq|gtq|tiki|years_of_service_months|(comp|Papi)_.*')
), filled AS (
    SELECT *, coalesce(value, median(value) OVER (PARTITION BY role_name, feature)) AS filled
    FROM (SELECT NULL AS role_name, * FROM measured
          UNION ALL SELECT position_name, * FROM measured WHERE position_name IS NOT NULL)
), statistics AS (
    SELECT role_name, feature, count(*) AS employee_count,
           if(count(DISTINCT filled) > 1 AND count(DISTINCT is_high_performer) > 1,
              corr(filled, is_high_performer), NULL) AS correlation,
           avg(value) FILTER (is_high_performer = 1) AS high_performer_mean,
           avg(value) FILTER (is_high_performer = 0) AS other_mean,
           high_performer_mean - other_mean AS mean_diff,
           coalesce(mean_diff / nullif(sqrt((var_samp(value) FILTER (is_high_performer = 1)
                                             + var_samp(value) FILTER (is_high_performer = 0)) / 2), 0), 0) AS cohens_d
    FROM filled
    GROUP BY role_name, feature
    HAVING count(value) >= 30
), series AS (
    -- The incomplete beta function I(x; a, b) as a power series, from whichever end converges well.
    SELECT *, employee_count * correlation ^ 2 < 10 AS is_weak,
           if(is_weak, correlation ^ 2, 1 - correlation ^ 2) AS x,
           if(is_weak, 0.5, employee_count / 2 - 1) AS a, if(is_weak, employee_count / 2 - 1, 0.5) AS b,
           CASE WHEN x <= 0 THEN 0 ELSE list_sum(list_transform(
               range(200 + ceil(-40 / ln(x))::BIGINT),
               lambda k: exp(lgamma(a + b + k) - lgamma(a + 1 + k) - lgamma(b) + (a + k) * ln(x) + b * ln(1 - x))))
           END AS beta
    FROM statistics
)
SELECT role_name, feature, employee_count, correlation, abs(correlation) AS abs_correlation,
       CASE WHEN is_weak THEN 1 - beta WHEN beta < 1e-300 THEN 0 ELSE beta END AS p_value,
       coalesce(p_value < 0.05, false) AS significant, high_performer_mean, other_mean, mean_diff, cohens_d,
       ['Small', 'Medium', 'Large'][1 + (abs(cohens_d) > 0.5)::INT + (abs(cohens_d) > 0.8)::INT] AS effect_size
FROM series

-- Pearson's test of each feature against the class, with Yates' correction for one degree of freedom.
-- uses: category_values
WITH cells AS (
    SELECT kind, feature, category, is_high_performer, coalesce(observed, 0) AS observed,
           category_size * class_size / sum(observed) OVER (PARTITION BY feature) AS expected
    FROM (SELECT kind, feature, category, count(*) AS category_size FROM category_values GROUP BY ALL)
    JOIN (SELECT feature, is_high_performer, count(*) AS class_size FROM category_values GROUP BY ALL) USING (feature)
    LEFT JOIN (SELECT feature, category, is_high_performer, count(*) AS observed FROM category_values GROUP BY ALL)
        USING (feature, category, is_high_performer)
), statistics AS (
    SELECT kind, feature, sum(observed) AS n, count(DISTINCT category) AS categories,
           count(DISTINCT is_high_performer) AS classes, (categories - 1) * (classes - 1) AS degrees,
           CASE degrees WHEN 0 THEN 0
                        WHEN 1 THEN sum(greatest(abs(observed - expected) - 0.5, 0) ^ 2 / expected)
                        ELSE sum((observed - expected) ^ 2 / expected) END AS chi2
    FROM cells
    GROUP BY kind, feature
), tails AS (
    -- The upper incomplete gamma function Q(a, x): a series for small x, else a continued fraction.
    SELECT *, degrees / 2 AS a, chi2 / 2 AS x,
           CASE WHEN x = 0 THEN 1
                WHEN x < a + 1
                THEN 1 - list_sum(list_transform(range(500), lambda k: exp((a + k) * ln(x) - x - lgamma(a + k + 1))))
                ELSE exp(a * ln(x) - x - lgamma(a)) / list_reduce(
                    range(500, 0, -1)::DOUBLE[], lambda rest, k: x + 2 * k - 1 - a - k * (k - a) / rest, x + 1001 - a)
           END AS tail
    FROM statistics
)
SELECT kind, feature, n, categories, classes, chi2, if(tail < 1e-300, 0, tail) AS p_value, tail < 0.05 AS significant
FROM tails

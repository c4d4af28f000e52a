-- The 20 columns that correlate most positively with each of the two targets.
-- uses: correlation_matrix
SELECT target, row_number() OVER (PARTITION BY target ORDER BY round(correlation, 9) DESC, feature)::INT AS place,
       feature, correlation, pair_count
FROM (
    SELECT *, unnest([feature_a, feature_b]) AS target, unnest([feature_b, feature_a]) AS feature
    FROM correlation_matrix
)
WHERE target IN ('is_high_performer', 'rating') AND correlation IS NOT NULL
QUALIFY place <= 20

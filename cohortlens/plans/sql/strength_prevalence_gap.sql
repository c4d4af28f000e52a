-- The share of each class that holds each theme.
-- uses: theme_mentions
SELECT *, high_percent - other_percent AS gap
FROM (
    SELECT theme,
           100 * count(*) FILTER (is_high_performer = 1) / (
               SELECT nullif(count(DISTINCT employee_id), 0) FROM theme_mentions WHERE is_high_performer = 1
           ) AS high_percent,
           100 * count(*) FILTER (is_high_performer = 0) / (
               SELECT nullif(count(DISTINCT employee_id), 0) FROM theme_mentions WHERE is_high_performer = 0
           ) AS other_percent
    FROM theme_mentions
    GROUP BY theme
)

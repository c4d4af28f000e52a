-- The five most mentioned themes per class.
-- uses: theme_mentions
SELECT is_high_performer,
       row_number() OVER (PARTITION BY is_high_performer ORDER BY count(*) DESC, theme)::INT AS place,
       theme, count(*) AS mention_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY is_high_performer) AS percent
FROM theme_mentions
GROUP BY is_high_performer, theme
QUALIFY place <= 5

-- The first five themes as lists.
-- uses: theme_variables
SELECT employee_id, list(sub_tv ORDER BY pos) AS top5_themes, list(tgv ORDER BY pos) AS top5_groups
FROM theme_variables
GROUP BY ALL

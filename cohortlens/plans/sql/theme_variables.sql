-- Each employee's first five mapped themes.
SELECT employee_id, tv, sub_tv, tgv,
       row_number() OVER (PARTITION BY employee_id ORDER BY rank NULLS LAST, theme)::INT AS pos
FROM strengths JOIN map_tgv ON theme = sub_tv
WHERE tv = 'Strengths' AND employee_id IS NOT NULL
QUALIFY pos <= 5

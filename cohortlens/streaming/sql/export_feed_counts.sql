-- Lines, late lines and resent lines per site and day.
SELECT source_site, exported_at::DATE AS export_date, count(*) AS line_count,
       count(*) FILTER (received_at > exported_at + INTERVAL 24 HOURS) AS late_count,
       count(*) - count(DISTINCT (target_table, exported_at, csv_line)) AS resent_count,
       max(received_at) AS last_received_at
FROM hr_export_lines
GROUP BY ALL

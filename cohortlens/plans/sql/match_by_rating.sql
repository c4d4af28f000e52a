-- Overall rates per rating, outside the vacancy's cohort.
-- uses: final_match_rates, population
SELECT job_vacancy_id, rating, count(*) AS employee_count, avg(final_match_rate) AS mean_rate,
       median(final_match_rate) AS median_rate, stddev_samp(final_match_rate) AS stddev_rate
FROM final_match_rates
JOIN population USING (employee_id)
ANTI JOIN cohort_entries USING (job_vacancy_id, employee_id)
GROUP BY ALL

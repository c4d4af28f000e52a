-- Overall rates as reports show them.
-- uses: final_match_rates
SELECT job_vacancy_id, employee_id, round(final_match_rate::DECIMAL(18, 10), 2)::DOUBLE AS final_match_rate,
       format('{}/{}', filled_tgv_count, total_tgv_count) AS final_data_filled
FROM final_match_rates

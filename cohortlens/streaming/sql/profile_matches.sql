-- Overall rates from the four numeric tests alone.
-- uses: numeric_matches
SELECT job_vacancy_id, employee_id, sum(scores)::INT AS score_count, avg(rate) AS test_match_rate
FROM (
    SELECT job_vacancy_id, employee_id, tgv, count(*) AS scores, avg(tv_match_rate) AS rate
    FROM numeric_matches
    WHERE tv <> 'PAPI'
    GROUP BY ALL
)
GROUP BY ALL

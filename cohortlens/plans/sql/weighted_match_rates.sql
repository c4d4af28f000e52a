-- The group rates averaged under each vacancy's configured weights.
-- uses: group_match_rates
WITH configs AS (
    SELECT job_vacancy_id, if(json_valid(weights_config), weights_config, '{}') AS config FROM talent_benchmarks
), weights AS (
    SELECT job_vacancy_id, key AS tgv,
           if(type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(value AS DOUBLE), NULL) AS given
    FROM configs, json_each(config)
    WHERE json_type(config) = 'OBJECT'
    QUALIFY id = max(id) OVER (PARTITION BY job_vacancy_id, key)
)
SELECT job_vacancy_id, employee_id,
       sum(weight * tgv_match_rate) / nullif(sum(weight), 0) AS weighted_match_rate, sum(weight) AS weight_sum
FROM (
    SELECT *, if(given >= 0, given, 1) AS weight
    FROM group_match_rates LEFT JOIN weights USING (job_vacancy_id, tgv)
)
GROUP BY ALL

WITH states AS (
    SELECT customer_id, arg_max(state, address_id) AS state
    FROM stored_address
    WHERE regexp_matches(state, '[^\p{Z}\t-\r\x85]')
    GROUP BY customer_id
), monthly AS (
    SELECT customer_id, date_trunc('month', period)::DATE AS usage_month,
           sum(round(data_used_gb * 1000))::BIGINT AS data_mb
    FROM (SELECT DISTINCT * FROM stored_usage)
    WHERE isfinite(data_used_gb)
    GROUP BY customer_id, usage_month
)
SELECT state,
       usage_month,
       row_number() OVER (PARTITION BY state, usage_month ORDER BY data_mb DESC, customer_id)::INTEGER AS usage_rank,
       customer_id,
       data_mb
FROM monthly JOIN states USING (customer_id)
QUALIFY usage_rank <= 10

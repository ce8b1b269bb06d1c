WITH matched AS (
    SELECT *, isfinite(data_used_gb) AND data_used_gb > data_limit_gb AS is_over_data
    FROM (SELECT DISTINCT * FROM stored_usage)
    JOIN stored_plans USING (customer_id, account_id, plan_id)
)
SELECT plan_id,
       date_trunc('month', period)::DATE AS usage_month,
       count(*) AS usage_rows,
       count(*) FILTER (is_over_data) AS over_data,
       count(*) FILTER (call_minutes_spent > call_minutes) AS over_minutes,
       count(*) FILTER (sms_sent > sms_limit) AS over_sms,
       coalesce(sum(data_used_gb - data_limit_gb) FILTER (is_over_data), 0) AS excess_gb
FROM matched
GROUP BY plan_id, usage_month

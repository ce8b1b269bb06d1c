WITH members AS (
    SELECT customer_id, account_id, date_trunc('month', start_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', start_date)) AS cohort_accounts
    FROM stored_accounts
), active AS (
    SELECT DISTINCT customer_id, account_id, date_trunc('month', period)::DATE AS usage_month
    FROM stored_usage
    WHERE (isfinite(data_used_gb) AND data_used_gb > 0) OR call_minutes_spent > 0 OR sms_sent > 0
)
SELECT cohort_month,
       usage_month,
       date_diff('month', cohort_month, usage_month)::INTEGER AS months_since_start,
       cohort_accounts,
       count(*) AS active_accounts,
       count(*) / cohort_accounts AS retention
FROM members JOIN active USING (customer_id, account_id)
WHERE usage_month >= cohort_month
GROUP BY cohort_month, usage_month, cohort_accounts

WITH main_plans AS (
    SELECT customer_id, account_id, period, plan_id
    FROM stored_usage
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, account_id, period
        ORDER BY CASE WHEN isfinite(data_used_gb) THEN data_used_gb END DESC NULLS LAST, plan_id) = 1
), steps AS (
    SELECT *, lag(plan_id) OVER (PARTITION BY customer_id, account_id ORDER BY period) AS from_plan_id
    FROM main_plans
)
SELECT from_plan_id,
       plan_id AS to_plan_id,
       count(*) AS moves,
       count(DISTINCT (customer_id, account_id)) AS accounts,
       max(period) AS last_period
FROM steps
WHERE from_plan_id <> plan_id
GROUP BY from_plan_id, plan_id

WITH bills AS (
    SELECT DISTINCT *, date_trunc('month', billing_period)::DATE AS billing_month,
           CASE WHEN isfinite(total_amount) THEN round(total_amount * 100)::BIGINT END AS cents
    FROM stored_billing
)
SELECT (grouping(billing_month) + grouping(payment_method))::INTEGER AS rollup_level,
       billing_month,
       payment_method,
       count(*) AS bills,
       count(DISTINCT (customer_id, account_id)) AS accounts,
       coalesce(sum(cents), 0)::BIGINT AS billed_cents,
       coalesce(sum(cents) FILTER (lower(payment_status) = 'paid'), 0)::BIGINT AS paid_cents
FROM bills
GROUP BY ROLLUP (billing_month, payment_method)

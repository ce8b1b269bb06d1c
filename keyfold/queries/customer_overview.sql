WITH accounts AS (
    SELECT customer_id, count(*) AS accounts, sum(round(balance * 100)) FILTER (isfinite(balance)) AS balance_cents
    FROM stored_accounts GROUP BY ALL
), usage AS (
    SELECT customer_id, sum(data_used_gb) FILTER (isfinite(data_used_gb)) AS data_used_gb
    FROM (SELECT DISTINCT * FROM stored_usage) GROUP BY ALL
), bills AS (
    SELECT customer_id, count(*) AS bills, max(billing_period) AS last_billing_period,
           sum(round(total_amount * 100)) FILTER (isfinite(total_amount)) AS billed_cents
    FROM (SELECT DISTINCT * FROM stored_billing) GROUP BY ALL
)
SELECT customer_id,
       coalesce(accounts, 0) AS accounts,
       coalesce(balance_cents, 0)::BIGINT AS balance_cents,
       coalesce(data_used_gb, 0) AS data_used_gb,
       coalesce(bills, 0) AS bills,
       coalesce(billed_cents, 0)::BIGINT AS billed_cents,
       last_billing_period,
       (SELECT count(*) FROM stored_devices d WHERE d.customer_id = c.customer_id) AS devices,
       (SELECT count(*) FROM stored_tickets t WHERE t.customer_id = c.customer_id AND resolved_at IS NULL)
           AS open_tickets
FROM stored_customers c
LEFT JOIN accounts USING (customer_id)
LEFT JOIN usage USING (customer_id)
LEFT JOIN bills USING (customer_id)

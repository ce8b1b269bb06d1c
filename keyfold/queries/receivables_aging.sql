WITH open_bills AS (
    SELECT DISTINCT *, coalesce(DATE '2025-01-01' - due_date, 0) AS age,
           CASE WHEN isfinite(total_amount) THEN round(total_amount * 100)::BIGINT ELSE 0 END AS cents
    FROM stored_billing
    WHERE lower(payment_status) IN ('pending', 'overdue')
)
SELECT customer_id,
       count(*) AS open_bills,
       min(due_date) AS oldest_due_date,
       sum(if(age <= 0, cents, 0))::BIGINT AS not_due_cents,
       sum(if(age > 0 AND age <= 30, cents, 0))::BIGINT AS days_1_30_cents,
       sum(if(age > 30 AND age <= 60, cents, 0))::BIGINT AS days_31_60_cents,
       sum(if(age > 60 AND age <= 90, cents, 0))::BIGINT AS days_61_90_cents,
       sum(if(age > 90, cents, 0))::BIGINT AS over_90_cents
FROM open_bills
GROUP BY customer_id

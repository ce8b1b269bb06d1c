WITH tickets AS (
    SELECT *, CASE WHEN resolved_at >= created_at THEN (resolved_at - created_at)::INTEGER END AS days
    FROM stored_tickets
)
SELECT date_trunc('month', created_at)::DATE AS created_month,
       issue_type,
       count(*) AS tickets,
       count(*) - count(resolved_at) AS unresolved,
       count(days) AS timed,
       avg(days) AS mean_days,
       list(days ORDER BY days NULLS LAST)[(count(days) * 50 + 99) // 100] AS median_days,
       list(days ORDER BY days NULLS LAST)[(count(days) * 90 + 99) // 100] AS p90_days
FROM tickets
GROUP BY created_month, issue_type

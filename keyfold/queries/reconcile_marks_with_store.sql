WITH marked AS (
    SELECT substr(entity_name, length('Customers_') + 1) AS customer_id, last_timestamp
    FROM ingest_marks
    WHERE starts_with(entity_name, 'Customers_')
), unmatched AS (
    SELECT customer_id, 'mark_without_row' AS problem, last_timestamp
    FROM marked ANTI JOIN stored_customers USING (customer_id)
    UNION ALL
    SELECT customer_id, 'row_without_mark', NULL
    FROM stored_customers ANTI JOIN marked USING (customer_id)
)
SELECT *, (SELECT count(*) FROM stored_accounts a WHERE a.customer_id = unmatched.customer_id) AS accounts
FROM unmatched

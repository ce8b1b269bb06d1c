WITH keyed (table_name, key_name, key_values, whole_row) AS (
    SELECT 'Customers', 'primary', [customer_id], t::VARCHAR FROM stored_customers t
    UNION ALL SELECT 'Address', 'primary', [customer_id, address_id], t::VARCHAR FROM stored_address t
    UNION ALL SELECT 'Accounts', 'primary', [customer_id, account_id], t::VARCHAR FROM stored_accounts t
    UNION ALL SELECT 'Plans', 'primary', [customer_id, account_id, plan_id], t::VARCHAR FROM stored_plans t
    UNION ALL SELECT 'Usage', 'primary', [customer_id, account_id, plan_id, period::VARCHAR], t::VARCHAR
              FROM stored_usage t
    UNION ALL SELECT 'Billing', 'primary', [customer_id, account_id, billing_id], t::VARCHAR FROM stored_billing t
    UNION ALL SELECT 'Devices', 'primary', [customer_id, account_id, device_id], t::VARCHAR FROM stored_devices t
    UNION ALL SELECT 'Tickets', 'primary', [customer_id, account_id, ticket_id], t::VARCHAR FROM stored_tickets t
    UNION ALL SELECT 'Devices', 'device_id', [device_id], t::VARCHAR FROM stored_devices t
)
SELECT table_name,
       key_name,
       array_to_string(key_values, '/') AS key_value,
       count(*) AS row_count,
       count(DISTINCT whole_row) AS distinct_rows
FROM keyed
GROUP BY table_name, key_name, key_values
HAVING count(*) > 1

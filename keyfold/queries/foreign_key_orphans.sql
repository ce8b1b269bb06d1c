WITH links (child_table, row_key, parent_table, wanted) AS (
    SELECT 'Address', [customer_id, address_id], 'Customers', [customer_id] FROM stored_address
    UNION SELECT 'Accounts', [customer_id, account_id], 'Customers', [customer_id] FROM stored_accounts
    UNION SELECT 'Plans', [customer_id, account_id, plan_id], 'Accounts', [customer_id, account_id] FROM stored_plans
    UNION SELECT 'Usage', [customer_id, account_id, plan_id, period::VARCHAR],
                 'Plans', [customer_id, account_id, plan_id] FROM stored_usage
    UNION SELECT 'Billing', [customer_id, account_id, billing_id],
                 'Accounts', [customer_id, account_id] FROM stored_billing
    UNION SELECT 'Devices', [customer_id, account_id, device_id],
                 'Accounts', [customer_id, account_id] FROM stored_devices
    UNION SELECT 'Tickets', [customer_id, account_id, ticket_id],
                 'Accounts', [customer_id, account_id] FROM stored_tickets
    UNION SELECT 'Tickets', [customer_id, account_id, ticket_id],
                 'Devices', [device_id] FROM stored_tickets WHERE device_id IS NOT NULL
), present (parent_table, wanted) AS (
    SELECT 'Customers', [customer_id] FROM stored_customers
    UNION SELECT 'Accounts', [customer_id, account_id] FROM stored_accounts
    UNION SELECT 'Plans', [customer_id, account_id, plan_id] FROM stored_plans
    UNION SELECT 'Devices', [device_id] FROM stored_devices
)
SELECT child_table, array_to_string(row_key, '/') AS row_key, parent_table, array_to_string(wanted, '/') AS missing_key
FROM links ANTI JOIN present USING (parent_table, wanted)

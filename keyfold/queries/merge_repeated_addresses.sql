SELECT customer_id, address_id, min(address_id) OVER same AS kept_address_id, count(*) OVER same AS group_size
FROM stored_address
WINDOW same AS (PARTITION BY customer_id, street, city, state, postal_code, country)

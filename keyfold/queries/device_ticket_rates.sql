WITH counted AS (
    SELECT brand, model,
           (SELECT count(*) FROM stored_tickets t
            WHERE t.customer_id = d.customer_id AND t.account_id = d.account_id AND t.device_id = d.device_id) AS own
    FROM stored_devices d
)
SELECT brand,
       model,
       count(*) AS devices,
       count(*) FILTER (own > 0) AS devices_with_tickets,
       sum(own)::BIGINT AS tickets,
       avg(own) AS tickets_per_device
FROM counted
GROUP BY brand, model

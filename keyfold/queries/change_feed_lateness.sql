WITH records AS (
    SELECT record_id, lower(table_name) AS table_name, commit_timestamp, count(*) AS deliveries
    FROM change_records
    GROUP BY ALL
), lagging AS (
    SELECT *, (epoch_us(max(commit_timestamp) OVER (ORDER BY record_id)) - epoch_us(commit_timestamp)) / 1e6 AS behind
    FROM records
)
SELECT table_name,
       count(*) AS records,
       count(*) FILTER (deliveries > 1) AS redelivered,
       count(*) FILTER (behind > 0) AS late,
       count(*) FILTER (behind > 3600) AS over_an_hour,
       count(*) FILTER (behind > 24 * 3600) AS over_a_day,
       count(*) FILTER (behind > 7 * 24 * 3600) AS over_a_week,
       max(behind) AS max_seconds
FROM lagging
GROUP BY table_name

-- Per created day: rows by delay between the created day and the UTC day of loading.
WITH d AS (SELECT created_date, CAST(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - created_date AS INTEGER) AS delay FROM service_orders)
SELECT created_date, count(*) AS rows, count(*) FILTER (WHERE delay <= 0) AS same_day,
       count(*) FILTER (WHERE delay = 1) AS next_day, count(*) FILTER (WHERE delay >= 2) AS late,
       max(delay) AS max_delay_days
FROM d GROUP BY created_date

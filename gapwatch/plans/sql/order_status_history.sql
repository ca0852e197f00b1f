-- Distinct status values per order line in load order, with the previous value.
WITH v AS (SELECT DISTINCT order_id, item_suffix, status_code, status_date, loaded_at FROM service_orders)
SELECT order_id, item_suffix, CAST(row_number() OVER w AS INTEGER) AS seq, status_code, status_date, loaded_at,
       lag(status_code) OVER w AS prev_status_code, lag(status_date) OVER w AS prev_status_date,
       CAST(status_date - lag(status_date) OVER w AS INTEGER) AS days_since_prev
FROM v WINDOW w AS (PARTITION BY order_id, item_suffix
                    ORDER BY loaded_at NULLS FIRST, status_date NULLS FIRST, status_code NULLS FIRST)

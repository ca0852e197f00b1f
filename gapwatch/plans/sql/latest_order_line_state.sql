-- Latest delivery per order line (later load, then status date, then status code) and deliveries.
SELECT order_id, item_suffix, customer_id, created_date, status_code, status_date, loaded_at, deliveries FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id, item_suffix) AS deliveries,
           row_number() OVER (PARTITION BY order_id, item_suffix
                              ORDER BY loaded_at DESC, status_date DESC NULLS LAST, status_code DESC NULLS LAST,
                                       customer_id DESC NULLS LAST, created_date DESC NULLS LAST) AS rn
    FROM service_orders
) WHERE rn = 1

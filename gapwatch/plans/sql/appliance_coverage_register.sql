-- Every serial number with its latest holder and how that holder's item is covered on 2024-12-31.
WITH rows AS (
    SELECT *, trim(item_serial_no, E' \t\n\r\f\x0B') AS serial_no FROM service_orders
    WHERE customer_id IS NOT NULL AND item_suffix IS NOT NULL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY serial_no ORDER BY created_date DESC, loaded_at DESC, order_id DESC, customer_id DESC, item_suffix DESC) AS place
    FROM rows WHERE serial_no <> ''
)
SELECT r.serial_no, r.customer_id, r.item_suffix, r.created_date AS last_created,
       (SELECT count(DISTINCT x.customer_id) FROM rows x WHERE x.serial_no = r.serial_no) AS holders,
       CASE WHEN (SELECT count(*) > 0 AND count(*) = count(p.contract_id) FROM product_contracts p
                  WHERE p.customer_id = r.customer_id AND p.item_suffix = r.item_suffix
                    AND DATE '2024-12-31' BETWEEN p.start_date AND p.end_date) THEN 'product'
            WHEN EXISTS (SELECT 1 FROM customer_contracts c WHERE c.customer_id = r.customer_id
                         AND DATE '2024-12-31' BETWEEN c.start_date AND c.end_date) THEN 'customer'
            ELSE 'none' END AS coverage
FROM placed r WHERE place = 1

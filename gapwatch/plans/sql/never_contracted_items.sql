-- Customer items with service orders and no product contract row in any period.
SELECT o.customer_id, o.item_suffix, count(*) AS order_rows, min(o.created_date) AS first_created,
       max(o.created_date) AS last_created
FROM service_orders o
WHERE o.customer_id IS NOT NULL AND o.item_suffix IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_contracts p WHERE p.customer_id = o.customer_id AND p.item_suffix = o.item_suffix)
GROUP BY o.customer_id, o.item_suffix

-- Distinct service-order rows with no product contract in force on their created day,
-- or with one in force that has no id.
SELECT DISTINCT o.*
FROM service_orders o
WHERE NOT EXISTS (
        SELECT 1 FROM product_contracts p
        WHERE p.customer_id = o.customer_id AND p.item_suffix = o.item_suffix
          AND o.created_date BETWEEN p.start_date AND p.end_date)
   OR EXISTS (
        SELECT 1 FROM product_contracts p
        WHERE p.customer_id = o.customer_id AND p.item_suffix = o.item_suffix
          AND o.created_date BETWEEN p.start_date AND p.end_date AND p.contract_id IS NULL)

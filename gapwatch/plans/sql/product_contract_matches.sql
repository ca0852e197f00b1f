-- Every order row with each product contract in force on its created day; unmatched rows padded.
SELECT o.order_id, o.customer_id, o.item_suffix, o.created_date, o.loaded_at, p.contract_id, p.start_date, p.end_date
FROM service_orders o
LEFT JOIN product_contracts p
  ON p.customer_id = o.customer_id AND p.item_suffix = o.item_suffix
 AND o.created_date BETWEEN p.start_date AND p.end_date

-- Product pairings without a contract id, paired with each customer agreement in force that day.
SELECT m.*, c.customer_id AS contract_customer_id, c.agreement_suffix
FROM (
  SELECT o.order_id, o.customer_id, o.item_suffix, o.created_date, o.loaded_at, p.contract_id, p.start_date, p.end_date
  FROM service_orders o
  LEFT JOIN product_contracts p
    ON p.customer_id = o.customer_id AND p.item_suffix = o.item_suffix
   AND o.created_date BETWEEN p.start_date AND p.end_date
) m
LEFT JOIN customer_contracts c
  ON c.customer_id = m.customer_id AND m.created_date BETWEEN c.start_date AND c.end_date
 AND m.contract_id IS NULL

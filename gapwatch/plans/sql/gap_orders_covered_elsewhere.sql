-- Partner gap orders (token 'VALMERE') with contracts in force on the same appliance under another key.
WITH rows AS (
    SELECT *, trim(item_serial_no, E' \t\n\r\f\x0B') AS serial_no FROM service_orders
)
SELECT DISTINCT o.order_id, o.item_suffix, o.customer_id, o.created_date, o.status_code, o.serial_no,
       k.customer_id AS found_customer_id, k.item_suffix AS found_item_suffix, p.contract_id
FROM rows o
JOIN rows k ON k.serial_no = o.serial_no AND o.serial_no <> ''
 AND (k.customer_id, k.item_suffix) IS DISTINCT FROM (o.customer_id, o.item_suffix)
JOIN product_contracts p ON p.customer_id = k.customer_id AND p.item_suffix = k.item_suffix AND p.contract_id IS NOT NULL
 AND o.created_date BETWEEN p.start_date AND p.end_date
WHERE strpos(upper(o.call_type), 'VALMERE') > 0
  AND (SELECT count(*) = 0 OR count(*) > count(g.contract_id) FROM product_contracts g
       WHERE g.customer_id = o.customer_id AND g.item_suffix = o.item_suffix AND o.created_date BETWEEN g.start_date AND g.end_date)

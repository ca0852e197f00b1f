-- Gap rows with the latest product contract of the item that ended before the order day.
WITH rows AS (
    SELECT DISTINCT customer_id, item_suffix, order_agreement_suffix, service_unit, order_id, plan_code, plan_purchase_date, plan_start_date, plan_expiry_date, origin_party_id, combined_party_id, merchandise_code, call_type, origin_code, created_date, created_unit, created_by, status_code, status_date, provider_code, item_model_no AS model_no, item_serial_no AS serial_no, brand, scheduled_date
    FROM service_orders
    WHERE strpos(upper(call_type), upper('VALMERE')) > 0
), flagged AS (
    SELECT r.*,
           (NOT EXISTS (SELECT 1 FROM product_contracts p WHERE p.customer_id = r.customer_id AND p.item_suffix = r.item_suffix
                 AND r.created_date BETWEEN p.start_date AND p.end_date)
     OR EXISTS (SELECT 1 FROM product_contracts p WHERE p.customer_id = r.customer_id AND p.item_suffix = r.item_suffix
                 AND r.created_date BETWEEN p.start_date AND p.end_date AND p.contract_id IS NULL)) AS is_gap
    FROM rows r
)
, gaps AS (
    SELECT DISTINCT order_id, item_suffix, customer_id, created_date, status_code FROM flagged WHERE is_gap
), best AS (
    SELECT * FROM (
        SELECT k.customer_id, k.item_suffix, k.created_date, p.contract_id, p.end_date AS d,
               row_number() OVER (PARTITION BY k.customer_id, k.item_suffix, k.created_date
                                  ORDER BY p.end_date DESC, p.contract_id) AS rn
        FROM (SELECT DISTINCT customer_id, item_suffix, created_date FROM gaps) k
        JOIN product_contracts p ON p.customer_id = k.customer_id AND p.item_suffix = k.item_suffix
         AND p.contract_id IS NOT NULL AND p.end_date < k.created_date
    ) WHERE rn = 1
)
SELECT DISTINCT g.order_id, g.item_suffix, g.customer_id, g.created_date, g.status_code,
       b.contract_id AS last_contract_id, b.d AS last_end_date, CAST(g.created_date - b.d AS INTEGER) AS lapse_days
FROM gaps g JOIN best b USING (customer_id, item_suffix, created_date)

-- Report rows (token 'VALMERE') of days before 2025-01-09 whose order row had no copy loaded
-- before the daily run (the next day, 06:00 UTC).
WITH cand AS (
    SELECT customer_id, item_suffix, order_agreement_suffix, service_unit, order_id, plan_code, plan_purchase_date, plan_start_date, plan_expiry_date, origin_party_id, combined_party_id, merchandise_code, call_type, origin_code, created_date, created_unit, created_by, status_code, status_date, provider_code, item_model_no AS model_no, item_serial_no AS serial_no, brand, scheduled_date
    FROM service_orders
    WHERE created_date < DATE '2025-01-09' AND strpos(upper(call_type), upper('VALMERE')) > 0
    GROUP BY ALL
    HAVING min(loaded_at) >= CAST(created_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 6 HOUR
), j1 AS (
    SELECT c.*, p.contract_id AS product_contract_id, p.start_date AS product_start_date, p.end_date AS product_end_date
    FROM cand c LEFT JOIN product_contracts p
      ON p.customer_id = c.customer_id AND p.item_suffix = c.item_suffix
     AND c.created_date BETWEEN p.start_date AND p.end_date
)
SELECT j1.*,
       CASE WHEN EXISTS (SELECT 1 FROM customer_contracts cc WHERE cc.customer_id = j1.customer_id
                         AND j1.created_date BETWEEN cc.start_date AND cc.end_date) THEN j1.customer_id END AS contract_customer_id,
       (SELECT min(agreement_suffix) FROM customer_contracts cc WHERE cc.customer_id = j1.customer_id
         AND j1.created_date BETWEEN cc.start_date AND cc.end_date) AS min_agreement_suffix
FROM (SELECT DISTINCT * FROM j1 WHERE product_contract_id IS NULL) j1

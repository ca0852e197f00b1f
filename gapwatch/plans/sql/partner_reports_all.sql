-- Report rows for every partner token, run date 2024-03-02, partner id in front.
WITH cand AS (
    SELECT DISTINCT pt.partner_id, customer_id, item_suffix, order_agreement_suffix, service_unit, order_id, plan_code, plan_purchase_date, plan_start_date, plan_expiry_date, origin_party_id, combined_party_id, merchandise_code, o.call_type, origin_code, created_date, created_unit, created_by, status_code, status_date, provider_code, o.item_model_no AS model_no, item_serial_no AS serial_no, brand, scheduled_date
    FROM service_orders o JOIN partners pt ON strpos(upper(o.call_type), upper(pt.token)) > 0
    WHERE o.created_date = DATE '2024-03-01'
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

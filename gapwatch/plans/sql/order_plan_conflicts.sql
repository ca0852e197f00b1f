-- Distinct order rows whose plan dates and product contracts disagree on the created day.
WITH rows AS (
    SELECT DISTINCT customer_id, item_suffix, order_agreement_suffix, service_unit, order_id, plan_code, plan_purchase_date, plan_start_date, plan_expiry_date, origin_party_id, combined_party_id, merchandise_code, call_type, origin_code, created_date, created_unit, created_by, status_code, status_date, provider_code, item_model_no, item_serial_no, brand, scheduled_date
    FROM service_orders
    WHERE plan_start_date IS NOT NULL AND plan_expiry_date IS NOT NULL
), judged AS (
    SELECT r.*, created_date BETWEEN plan_start_date AND plan_expiry_date AS planned,
           (SELECT count(*) = 0 OR count(*) > count(p.contract_id) FROM product_contracts p
            WHERE p.customer_id = r.customer_id AND p.item_suffix = r.item_suffix
              AND r.created_date BETWEEN p.start_date AND p.end_date) AS gap
    FROM rows r
)
SELECT order_id, item_suffix, customer_id, created_date, status_code, order_agreement_suffix, plan_code, plan_start_date, plan_expiry_date,
       CASE WHEN planned THEN 'plan_only' ELSE 'contract_only' END AS conflict,
       EXISTS (SELECT 1 FROM customer_contracts c WHERE c.customer_id = j.customer_id AND c.agreement_suffix = j.order_agreement_suffix
               AND j.created_date BETWEEN c.start_date AND c.end_date) AS agreement_in_force
FROM judged j WHERE planned = gap

-- Per created day: the partner's gap rows (token 'VALMERE') by the reason they lack coverage.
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
SELECT created_date,
       CASE
         WHEN customer_id IS NULL OR item_suffix IS NULL THEN 'missing_key'
         WHEN EXISTS (SELECT 1 FROM product_contracts p WHERE p.customer_id = f.customer_id AND p.item_suffix = f.item_suffix
                      AND f.created_date BETWEEN p.start_date AND p.end_date AND p.contract_id IS NULL) THEN 'contract_without_id'
         WHEN NOT EXISTS (SELECT 1 FROM product_contracts p WHERE p.customer_id = f.customer_id AND p.item_suffix = f.item_suffix)
              THEN 'never_contracted'
         WHEN EXISTS (SELECT 1 FROM product_contracts p WHERE p.customer_id = f.customer_id AND p.item_suffix = f.item_suffix
                      AND p.contract_id IS NOT NULL AND p.end_date < f.created_date)
          AND EXISTS (SELECT 1 FROM product_contracts p WHERE p.customer_id = f.customer_id AND p.item_suffix = f.item_suffix
                      AND p.contract_id IS NOT NULL AND p.start_date > f.created_date) THEN 'between_contracts'
         WHEN EXISTS (SELECT 1 FROM product_contracts p WHERE p.customer_id = f.customer_id AND p.item_suffix = f.item_suffix
                      AND p.contract_id IS NOT NULL AND p.end_date < f.created_date) THEN 'lapsed'
         WHEN EXISTS (SELECT 1 FROM product_contracts p WHERE p.customer_id = f.customer_id AND p.item_suffix = f.item_suffix
                      AND p.contract_id IS NOT NULL AND p.start_date > f.created_date) THEN 'not_yet_started'
         ELSE 'unusable_contract_rows'
       END AS reason,
       count(*) AS gap_rows
FROM flagged f
WHERE is_gap
GROUP BY ALL

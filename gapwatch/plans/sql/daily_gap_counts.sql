-- Per created day, token 'VALMERE': distinct partner rows, gap rows, gap rows with an agreement, rate.
WITH rows AS (
    SELECT DISTINCT customer_id, item_suffix, order_agreement_suffix, service_unit, order_id, plan_code, plan_purchase_date, plan_start_date, plan_expiry_date, origin_party_id, combined_party_id, merchandise_code, call_type, origin_code, created_date, created_unit, created_by, status_code, status_date, provider_code, item_model_no AS model_no, item_serial_no AS serial_no, brand, scheduled_date
    FROM service_orders
    WHERE strpos(upper(call_type), upper('VALMERE')) > 0
), flagged AS (
    SELECT r.*,
           (NOT EXISTS (SELECT 1 FROM product_contracts p WHERE p.customer_id = r.customer_id AND p.item_suffix = r.item_suffix
                 AND r.created_date BETWEEN p.start_date AND p.end_date)
     OR EXISTS (SELECT 1 FROM product_contracts p WHERE p.customer_id = r.customer_id AND p.item_suffix = r.item_suffix
                 AND r.created_date BETWEEN p.start_date AND p.end_date AND p.contract_id IS NULL)) AS is_gap,
           EXISTS (SELECT 1 FROM customer_contracts c WHERE c.customer_id = r.customer_id
            AND r.created_date BETWEEN c.start_date AND c.end_date) AS has_agreement
    FROM rows r
)
SELECT created_date, count(*) AS partner_rows, count(*) FILTER (WHERE is_gap) AS gap_rows,
       count(*) FILTER (WHERE is_gap AND has_agreement) AS customer_rows,
       (count(*) FILTER (WHERE is_gap))::DOUBLE / count(*) AS gap_rate
FROM flagged
GROUP BY created_date

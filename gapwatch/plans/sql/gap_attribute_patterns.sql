-- Attribute combinations held by at least one in 200 of the partner's gap rows, with their lift.
WITH rows AS (
    SELECT DISTINCT customer_id, item_suffix, order_agreement_suffix, service_unit, order_id, plan_code, plan_purchase_date, plan_start_date, plan_expiry_date, origin_party_id, combined_party_id, merchandise_code, call_type, origin_code, created_date, created_unit, created_by, status_code, status_date, provider_code, item_model_no, item_serial_no, brand, scheduled_date
    FROM service_orders WHERE strpos(upper(call_type), 'VALMERE') > 0
), flagged AS (
    SELECT r.* REPLACE (upper(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand),
           (NOT EXISTS (SELECT 1 FROM product_contracts p WHERE p.customer_id = r.customer_id AND p.item_suffix = r.item_suffix
                 AND r.created_date BETWEEN p.start_date AND p.end_date)
     OR EXISTS (SELECT 1 FROM product_contracts p WHERE p.customer_id = r.customer_id AND p.item_suffix = r.item_suffix
                 AND r.created_date BETWEEN p.start_date AND p.end_date AND p.contract_id IS NULL)) AS is_gap
    FROM rows r
), total AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_gap) AS g FROM flagged
), masks AS (SELECT unnest(range(1, 64)) AS m
), held AS (
    SELECT m, is_gap,
           CASE WHEN m & 1 > 0 THEN brand END AS brand, CASE WHEN m & 2 > 0 THEN plan_code END AS plan_code,
           CASE WHEN m & 4 > 0 THEN provider_code END AS provider_code, CASE WHEN m & 8 > 0 THEN merchandise_code END AS merchandise_code,
           CASE WHEN m & 16 > 0 THEN service_unit END AS service_unit, CASE WHEN m & 32 > 0 THEN origin_code END AS origin_code
    FROM flagged, masks
)
SELECT brand, plan_code, provider_code, merchandise_code, service_unit, origin_code,
       count(*) FILTER (WHERE is_gap) AS gap_rows, count(*) AS partner_rows,
       (count(*) FILTER (WHERE is_gap) / count(*)) / (SELECT g / n FROM total) AS lift
FROM held
WHERE bit_count(m) = (brand IS NOT NULL)::INT + (plan_code IS NOT NULL)::INT + (provider_code IS NOT NULL)::INT
    + (merchandise_code IS NOT NULL)::INT + (service_unit IS NOT NULL)::INT + (origin_code IS NOT NULL)::INT
GROUP BY m, brand, plan_code, provider_code, merchandise_code, service_unit, origin_code
HAVING count(*) FILTER (WHERE is_gap) * 200 >= (SELECT g FROM total)

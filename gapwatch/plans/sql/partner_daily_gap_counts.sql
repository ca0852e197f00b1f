-- Per partner and created day: distinct partner rows, gap rows, gap rows with an agreement.
WITH rows AS (
    SELECT DISTINCT pt.partner_id, o.* EXCLUDE (loaded_at, remarks, item_model_no, item_serial_no),
           o.item_model_no AS model_no, o.item_serial_no AS serial_no
    FROM service_orders o JOIN partners pt ON strpos(upper(o.call_type), upper(pt.token)) > 0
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
SELECT partner_id, created_date, count(*) AS partner_rows, count(*) FILTER (WHERE is_gap) AS gap_rows,
       count(*) FILTER (WHERE is_gap AND has_agreement) AS customer_rows
FROM flagged
GROUP BY partner_id, created_date

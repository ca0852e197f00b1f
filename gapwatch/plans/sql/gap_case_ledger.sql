-- Order lines reported as gaps per partner: first report, distinct rows and latest status of the line.
WITH reported AS (
    SELECT pt.partner_id, o.*,
           greatest(o.created_date + 1, (o.loaded_at::TIMESTAMP - INTERVAL 6 HOURS)::DATE + 1) AS run_date
    FROM service_orders o JOIN partners pt ON strpos(upper(o.call_type), upper(pt.token)) > 0
    WHERE NOT EXISTS (SELECT 1 FROM product_contracts p WHERE p.customer_id = o.customer_id AND p.item_suffix = o.item_suffix
                 AND o.created_date BETWEEN p.start_date AND p.end_date)
        OR EXISTS (SELECT 1 FROM product_contracts p WHERE p.customer_id = o.customer_id AND p.item_suffix = o.item_suffix
                 AND o.created_date BETWEEN p.start_date AND p.end_date AND p.contract_id IS NULL)
), counted AS (
    SELECT partner_id, order_id, item_suffix, count(*) AS report_rows
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at, remarks, run_date) FROM reported)
    GROUP BY ALL
), opened AS (
    SELECT partner_id, order_id, item_suffix, min(created_date) AS created_date, min(run_date)::DATE AS first_reported
    FROM reported GROUP BY ALL
), latest AS (
    SELECT order_id, item_suffix, status_code, status_date FROM service_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, item_suffix
        ORDER BY loaded_at DESC NULLS LAST, status_date DESC NULLS LAST, status_code DESC NULLS LAST) = 1
)
SELECT c.partner_id, c.order_id, c.item_suffix, o.created_date, o.first_reported, c.report_rows, l.status_code, l.status_date
FROM counted c
JOIN opened o ON o.partner_id = c.partner_id AND o.order_id = c.order_id AND o.item_suffix IS NOT DISTINCT FROM c.item_suffix
JOIN latest l ON l.order_id = c.order_id AND l.item_suffix IS NOT DISTINCT FROM c.item_suffix

-- Per partner and pair of months: distinct customers with a gap row in between.
WITH gaps AS (
    SELECT DISTINCT pt.partner_id, o.customer_id, date_trunc('month', o.created_date)::DATE AS month
    FROM service_orders o JOIN partners pt ON strpos(upper(o.call_type), upper(pt.token)) > 0
    WHERE o.customer_id IS NOT NULL
      AND (NOT EXISTS (SELECT 1 FROM product_contracts p WHERE p.customer_id = o.customer_id AND p.item_suffix = o.item_suffix
                 AND o.created_date BETWEEN p.start_date AND p.end_date)
        OR EXISTS (SELECT 1 FROM product_contracts p WHERE p.customer_id = o.customer_id AND p.item_suffix = o.item_suffix
                 AND o.created_date BETWEEN p.start_date AND p.end_date AND p.contract_id IS NULL))
), months AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month)
SELECT pt.partner_id, f.month AS from_month, t.month AS to_month, count(DISTINCT g.customer_id) AS customers
FROM partners pt JOIN months f ON true JOIN months t ON f.month <= t.month
LEFT JOIN gaps g ON g.partner_id = pt.partner_id AND g.month BETWEEN f.month AND t.month
GROUP BY ALL

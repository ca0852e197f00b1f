-- Series of an item's order days at most 30 days apart, with cover on the first day and later orders without it.
WITH visits AS (
    SELECT DISTINCT customer_id, item_suffix, created_date, order_id FROM service_orders
    WHERE customer_id IS NOT NULL AND item_suffix IS NOT NULL
), judged AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM product_contracts p WHERE p.customer_id = v.customer_id AND p.item_suffix = v.item_suffix
                   AND v.created_date BETWEEN p.start_date AND p.end_date)
           OR EXISTS (SELECT 1 FROM product_contracts p WHERE p.customer_id = v.customer_id AND p.item_suffix = v.item_suffix
                   AND v.created_date BETWEEN p.start_date AND p.end_date AND p.contract_id IS NULL) AS is_gap,
           NOT EXISTS (SELECT 1 FROM visits b WHERE b.customer_id = v.customer_id AND b.item_suffix = v.item_suffix
                   AND b.created_date < v.created_date AND b.created_date >= v.created_date - 30) AS begins
    FROM visits v
), placed AS (
    SELECT *, (SELECT max(b.created_date) FROM judged b WHERE b.customer_id = j.customer_id AND b.item_suffix = j.item_suffix
                   AND b.begins AND b.created_date <= j.created_date) AS first_created
    FROM judged j
)
SELECT customer_id, item_suffix, first_created, max(created_date) AS last_created, count(DISTINCT order_id) AS orders,
       bool_or(created_date = first_created AND NOT is_gap) AS began_covered,
       count(DISTINCT order_id) FILTER (WHERE is_gap AND created_date > first_created) AS later_gap_orders
FROM placed
GROUP BY customer_id, item_suffix, first_created

-- Product-limit estimate of the share of ended contracts still unrenewed, by repair during the contract.
WITH used AS (
    SELECT DISTINCT * FROM product_contracts
    WHERE customer_id IS NOT NULL AND item_suffix IS NOT NULL AND contract_id IS NOT NULL
      AND start_date <= end_date AND start_date <= DATE '2024-12-31'
), studied AS (
    SELECT *, (SELECT min(r.start_date) FROM used r WHERE r.customer_id = u.customer_id AND r.item_suffix = u.item_suffix
                  AND r.start_date > u.start_date) AS renewal,
           EXISTS (SELECT 1 FROM service_orders o WHERE o.customer_id = u.customer_id AND o.item_suffix = u.item_suffix
                  AND o.created_date BETWEEN u.start_date AND u.end_date) AS serviced
    FROM used u WHERE end_date < DATE '2024-12-31'
), waits AS (
    SELECT serviced, renewal IS NOT NULL AS renewed,
           CASE WHEN renewal IS NULL THEN DATE '2024-12-31' - end_date - 1 ELSE greatest(renewal - end_date - 1, 0) END AS days
    FROM studied
), steps AS (
    SELECT serviced, days, count(*) FILTER (WHERE renewed) AS renewed,
           (SELECT count(*) FROM waits a WHERE a.serviced = w.serviced AND a.days >= w.days) AS at_risk
    FROM waits w GROUP BY serviced, days HAVING count(*) FILTER (WHERE renewed) > 0
)
SELECT serviced, days, at_risk, renewed,
       (SELECT product(1 - b.renewed / b.at_risk) FROM steps b WHERE b.serviced = s.serviced AND b.days <= s.days) AS unrenewed_share
FROM steps s

-- Call-type values containing two or more partner tokens (case-insensitive, literal).
WITH m AS (
    SELECT c.call_type, list_sort(list(DISTINCT p.partner_id)) AS partner_ids
    FROM (SELECT DISTINCT call_type FROM service_orders WHERE call_type IS NOT NULL) c
    JOIN partners p ON strpos(upper(c.call_type), upper(p.token)) > 0
    GROUP BY c.call_type
    HAVING count(DISTINCT p.partner_id) >= 2
)
SELECT m.call_type, m.partner_ids, (SELECT count(*) FROM service_orders o WHERE o.call_type = m.call_type) AS order_rows
FROM m

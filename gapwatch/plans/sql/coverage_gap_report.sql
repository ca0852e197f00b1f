-- Coverage-gap report for token 'VALMERE', run date 2024-03-02 (report day 2024-03-01).
WITH periods AS (
    -- Per item with a contract in force: the periods of contracts without id.
    SELECT customer_id, item_suffix,
           coalesce(list(DISTINCT {'first': start_date, 'last': end_date}) FILTER (contract_id IS NULL), []) AS open
    FROM product_contracts
    WHERE start_date <= DATE '2024-03-01' AND end_date >= DATE '2024-03-01' AND customer_id IS NOT NULL AND item_suffix IS NOT NULL
    GROUP BY customer_id, item_suffix
),
judged AS (
    SELECT o.*, unnest(CASE WHEN p.customer_id IS NULL THEN [{'first': NULL::DATE, 'last': NULL::DATE}] ELSE p.open END) AS period
    FROM (
        SELECT DISTINCT
           customer_id, item_suffix, order_agreement_suffix, service_unit, order_id, plan_code, plan_purchase_date,
           plan_start_date, plan_expiry_date, origin_party_id, combined_party_id, merchandise_code, call_type,
           origin_code, created_date, created_unit, created_by, status_code, status_date, provider_code,
           item_model_no AS model_no, item_serial_no AS serial_no, brand, scheduled_date
        FROM service_orders
        WHERE created_date = DATE '2024-03-01' AND strpos(upper(call_type), upper('VALMERE')) > 0
    ) o
    LEFT JOIN periods p ON p.customer_id = o.customer_id AND p.item_suffix = o.item_suffix
),
agreements AS (
    SELECT customer_id, agreement_suffix FROM customer_contracts WHERE start_date <= DATE '2024-03-01' AND end_date >= DATE '2024-03-01'
)
SELECT judged.* EXCLUDE (period), NULL::BIGINT AS product_contract_id,
       period.first AS product_start_date, period.last AS product_end_date,
       CASE WHEN customer_id IN (SELECT customer_id FROM agreements WHERE customer_id IS NOT NULL) THEN customer_id END AS contract_customer_id,
       (SELECT min(a.agreement_suffix) FROM agreements a WHERE a.customer_id = judged.customer_id) AS min_agreement_suffix
FROM judged

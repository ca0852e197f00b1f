-- Gap (or overlap) in days between each valid product contract and its predecessor of the same item.
WITH v AS (
    SELECT DISTINCT * FROM (
    SELECT customer_id, item_suffix, contract_id, start_date, end_date FROM product_contracts
    WHERE customer_id IS NOT NULL AND item_suffix IS NOT NULL AND contract_id IS NOT NULL
      AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
    )
), l AS (
    SELECT *, lag(contract_id) OVER w AS prev_contract_id, lag(end_date) OVER w AS prev_end_date
    FROM v WINDOW w AS (PARTITION BY customer_id, item_suffix ORDER BY start_date, contract_id, end_date)
)
SELECT customer_id, item_suffix, contract_id, start_date, prev_contract_id, prev_end_date,
       CAST(start_date - prev_end_date - 1 AS INTEGER) AS lag_days
FROM l WHERE prev_end_date IS NOT NULL

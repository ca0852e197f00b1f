-- Pairs of distinct valid product contract rows of one item sharing at least one day.
WITH v AS (
    SELECT DISTINCT * FROM (
    SELECT customer_id, item_suffix, contract_id, start_date, end_date FROM product_contracts
    WHERE customer_id IS NOT NULL AND item_suffix IS NOT NULL AND contract_id IS NOT NULL
      AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
    )
)
SELECT a.customer_id, a.item_suffix, a.contract_id AS contract_id_a, b.contract_id AS contract_id_b,
       greatest(a.start_date, b.start_date) AS overlap_start, least(a.end_date, b.end_date) AS overlap_end,
       CAST(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1 AS INTEGER) AS overlap_days
FROM v a JOIN v b ON a.customer_id = b.customer_id AND a.item_suffix = b.item_suffix AND a.contract_id < b.contract_id
WHERE greatest(a.start_date, b.start_date) <= least(a.end_date, b.end_date)

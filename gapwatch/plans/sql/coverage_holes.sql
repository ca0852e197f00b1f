-- Gaps between consecutive coverage islands of each customer item.
WITH v AS (
    SELECT customer_id, item_suffix, contract_id, start_date, end_date FROM product_contracts
    WHERE customer_id IS NOT NULL AND item_suffix IS NOT NULL AND contract_id IS NOT NULL
      AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
), marked AS (
    SELECT *, CASE WHEN max(end_date) OVER (PARTITION BY customer_id, item_suffix ORDER BY start_date, end_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1 >= start_date THEN 0 ELSE 1 END AS opens
    FROM v
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY customer_id, item_suffix ORDER BY start_date, end_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
    FROM marked
), islands AS (
    SELECT customer_id, item_suffix, min(start_date) AS island_start, max(end_date) AS island_end,
           count(DISTINCT contract_id) AS contracts
    FROM numbered GROUP BY customer_id, item_suffix, island
)
SELECT * FROM (
    SELECT customer_id, item_suffix, island_end + 1 AS hole_start,
           lead(island_start) OVER (PARTITION BY customer_id, item_suffix ORDER BY island_start) - 1 AS hole_end,
           CAST(lead(island_start) OVER (PARTITION BY customer_id, item_suffix ORDER BY island_start) - island_end - 1 AS INTEGER) AS hole_days
    FROM islands
) WHERE hole_end IS NOT NULL

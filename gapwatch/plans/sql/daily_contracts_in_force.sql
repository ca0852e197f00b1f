-- Per day of 2023-2024: distinct product contract ids and distinct customers with an agreement in force.
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
)
SELECT days.day,
       (SELECT count(DISTINCT contract_id) FROM product_contracts p WHERE days.day BETWEEN p.start_date AND p.end_date) AS product_contracts,
       (SELECT count(DISTINCT customer_id) FROM customer_contracts c WHERE days.day BETWEEN c.start_date AND c.end_date) AS customers_with_agreement
FROM days

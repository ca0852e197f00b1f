-- Product contracts in force on 2024-03-01, both ends included.
SELECT * FROM product_contracts WHERE start_date <= DATE '2024-03-01' AND end_date >= DATE '2024-03-01'

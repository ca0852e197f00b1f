-- Service-order rows created on the day before run date 2024-03-02.
SELECT * FROM service_orders WHERE created_date = DATE '2024-03-02' - INTERVAL 1 DAY

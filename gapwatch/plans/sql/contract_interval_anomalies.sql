-- Contract rows with NULL bounds, inverted periods or missing ids, with sorted reason codes.
WITH r AS (
    SELECT 'product' AS source, customer_id, item_suffix, contract_id, CAST(NULL AS INTEGER) AS agreement_suffix,
           start_date, end_date,
           list_sort(list_filter([CASE WHEN start_date IS NULL THEN 'null_start' END,
                                  CASE WHEN end_date IS NULL THEN 'null_end' END,
                                  CASE WHEN end_date < start_date THEN 'end_before_start' END,
                                  CASE WHEN customer_id IS NULL THEN 'null_customer' END,
                                  CASE WHEN item_suffix IS NULL THEN 'null_item' END,
                                  CASE WHEN contract_id IS NULL THEN 'null_contract_id' END], lambda x: x IS NOT NULL)) AS reasons
    FROM product_contracts
    UNION ALL
    SELECT 'customer', customer_id, NULL, NULL, agreement_suffix, start_date, end_date,
           list_sort(list_filter([CASE WHEN start_date IS NULL THEN 'null_start' END,
                                  CASE WHEN end_date IS NULL THEN 'null_end' END,
                                  CASE WHEN end_date < start_date THEN 'end_before_start' END,
                                  CASE WHEN customer_id IS NULL THEN 'null_customer' END,
                                  CASE WHEN agreement_suffix IS NULL THEN 'null_suffix' END], lambda x: x IS NOT NULL))
    FROM customer_contracts
)
SELECT * FROM r WHERE len(reasons) > 0

-- Order rows with a missing customer, item or call type, or loaded (UTC day) before their created day.
WITH r AS (
    SELECT order_id, item_suffix, customer_id, created_date, loaded_at,
           list_sort(list_filter([CASE WHEN customer_id IS NULL THEN 'null_customer' END,
                                  CASE WHEN item_suffix IS NULL THEN 'null_item' END,
                                  CASE WHEN call_type IS NULL OR regexp_replace(call_type, '^\s+|\s+$', '', 'g') = ''
                                       THEN 'null_call_type' END,
                                  CASE WHEN CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) < created_date
                                       THEN 'loaded_before_created' END], lambda x: x IS NOT NULL)) AS reasons
    FROM service_orders
)
SELECT * FROM r WHERE len(reasons) > 0

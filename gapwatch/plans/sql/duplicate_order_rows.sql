-- Order rows equal in all 26 columns occurring more than once, with the number of copies.
SELECT order_id, item_suffix, customer_id, created_date, status_code, loaded_at, count(*) AS copies
FROM service_orders
GROUP BY customer_id, item_suffix, order_agreement_suffix, service_unit, order_id, plan_code, plan_purchase_date, plan_start_date, plan_expiry_date, origin_party_id, combined_party_id, merchandise_code, call_type, origin_code, created_date, created_unit, created_by, status_code, status_date, provider_code, item_model_no, item_serial_no, brand, scheduled_date, loaded_at, remarks
HAVING count(*) > 1

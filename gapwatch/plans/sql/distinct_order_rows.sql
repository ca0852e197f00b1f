-- Distinct rows over the 24 report order columns.
SELECT DISTINCT customer_id, item_suffix, order_agreement_suffix, service_unit, order_id, plan_code, plan_purchase_date, plan_start_date, plan_expiry_date, origin_party_id, combined_party_id, merchandise_code, call_type, origin_code, created_date, created_unit, created_by, status_code, status_date, provider_code, item_model_no AS model_no, item_serial_no AS serial_no, brand, scheduled_date
FROM service_orders

-- The landed table once caught up: every source row, as often as in the source.
SELECT * FROM service_orders

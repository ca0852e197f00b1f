-- Service-order rows whose call type contains 'VALMERE' in any case, matched literally.
SELECT * FROM service_orders WHERE strpos(upper(call_type), upper('VALMERE')) > 0

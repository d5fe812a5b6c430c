SELECT DISTINCT ON (event_type, change_id) * FROM order_audit

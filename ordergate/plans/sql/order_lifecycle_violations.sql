SELECT order_id, 'missing_order_date' AS problem FROM shop_orders WHERE ordered_at IS NULL
UNION ALL SELECT order_id, 'shipped_before_ordered' FROM shop_orders WHERE shipped_at < ordered_at
UNION ALL SELECT order_id, 'received_before_shipped' FROM shop_orders WHERE received_at < shipped_at
UNION ALL SELECT order_id, 'received_without_shipment' FROM shop_orders WHERE received_at IS NOT NULL AND shipped_at IS NULL
UNION ALL SELECT order_id, 'code_without_shipment' FROM shop_orders WHERE confirmation_code IS NOT NULL AND shipped_at IS NULL

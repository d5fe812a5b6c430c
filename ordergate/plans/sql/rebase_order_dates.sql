SELECT order_id, ordered_at + (date_trunc('day', TIMESTAMP '2026-07-01 09:30:00') - (SELECT max(ordered_at) FROM shop_orders)) AS ordered_at, shipped_at + (date_trunc('day', TIMESTAMP '2026-07-01 09:30:00') - (SELECT max(ordered_at) FROM shop_orders)) AS shipped_at, received_at + (date_trunc('day', TIMESTAMP '2026-07-01 09:30:00') - (SELECT max(ordered_at) FROM shop_orders)) AS received_at,
       customer_id, customer_account, confirmation_code, tax, item_count, goods_total, freight_total, order_total, priority
FROM shop_orders

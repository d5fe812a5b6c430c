SELECT l.line_id, l.order_id, l.product_id, p.sale_end
FROM order_lines l JOIN products p ON p.product_id = l.product_id JOIN shop_orders o ON o.order_id = l.order_id
WHERE o.shipped_at IS NULL AND (p.sale_end IS NULL OR date_trunc('second', p.sale_end) < TIMESTAMP '2026-07-01 09:30:00')

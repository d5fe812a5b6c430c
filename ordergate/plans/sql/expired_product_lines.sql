SELECT l.line_id, l.order_id, l.product_id, o.ordered_at, p.sale_end
FROM order_lines l JOIN products p ON p.product_id = l.product_id JOIN shop_orders o ON o.order_id = l.order_id
WHERE date_trunc('second', p.sale_end) <= date_trunc('second', o.ordered_at)

WITH req AS (SELECT DISTINCT * FROM line_changes)
SELECT r.change_id, r.op, r.line_id, r.order_id, r.product_id,
       p.product_id IS NOT NULL AS product_found, o.order_id IS NOT NULL AS order_found,
       p.sale_start, p.sale_end, o.ordered_at, o.shipped_at
FROM req r LEFT JOIN products p ON p.product_id = r.product_id
LEFT JOIN shop_orders o ON o.order_id = r.order_id

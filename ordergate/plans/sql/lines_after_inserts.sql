WITH req AS (SELECT DISTINCT * FROM line_changes WHERE op = 'insert'),
d AS (
  SELECT r.change_id, r.line_id, r.order_id, r.product_id, r.quantity,
         o.ordered_at, o.shipped_at, p.sale_end,
         CASE WHEN p.product_id IS NULL THEN 'missing_product'
              WHEN o.order_id IS NULL THEN 'missing_order'
              WHEN date_trunc('second', p.sale_end) <= date_trunc('second', o.ordered_at) THEN 'sale_ended'
              ELSE 'ok' END AS reason
  FROM req r
  LEFT JOIN products p ON p.product_id = r.product_id
  LEFT JOIN shop_orders o ON o.order_id = r.order_id)
SELECT line_id, order_id, product_id, quantity FROM order_lines
UNION ALL
SELECT line_id, order_id, product_id, quantity FROM d WHERE reason = 'ok'

WITH req AS (SELECT DISTINCT * FROM line_changes WHERE op = 'delete'),
d AS (
  SELECT r.change_id, r.line_id, r.order_id, r.product_id,
         o.ordered_at, o.shipped_at, p.sale_end,
         CASE WHEN p.product_id IS NULL THEN 'missing_product'
              WHEN o.order_id IS NULL THEN 'missing_order'
              WHEN o.shipped_at IS NOT NULL THEN 'already_shipped'
              WHEN (p.sale_end IS NULL OR NOT (date_trunc('second', p.sale_end) < TIMESTAMP '2026-07-01 09:30:00')) THEN 'still_on_sale'
              ELSE 'ok' END AS reason
  FROM req r
  LEFT JOIN products p ON p.product_id = r.product_id
  LEFT JOIN shop_orders o ON o.order_id = r.order_id)
SELECT change_id, line_id, order_id, product_id, ordered_at, shipped_at, sale_end, reason, reason = 'ok' AS accepted FROM d

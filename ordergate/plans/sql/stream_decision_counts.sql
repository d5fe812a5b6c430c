WITH req AS (SELECT DISTINCT * FROM line_changes),
d AS (
  SELECT r.op, r.event_at,
         CASE WHEN p.product_id IS NULL THEN 'missing_product'
              WHEN o.order_id IS NULL THEN 'missing_order'
              WHEN r.op = 'insert' AND date_trunc('second', p.sale_end) <= date_trunc('second', o.ordered_at) THEN 'sale_ended'
              WHEN r.op = 'delete' AND o.shipped_at IS NOT NULL THEN 'already_shipped'
              WHEN r.op = 'delete' AND NOT (date_trunc('second', p.sale_end) < date_trunc('second', r.event_at)) THEN 'still_on_sale'
              ELSE 'ok' END AS reason
  FROM req r
  LEFT JOIN products p ON p.product_id = r.product_id
  LEFT JOIN shop_orders o ON o.order_id = r.order_id)
SELECT op, date_trunc('hour', event_at) AS window_start, reason, count(*) AS changes FROM d GROUP BY ALL

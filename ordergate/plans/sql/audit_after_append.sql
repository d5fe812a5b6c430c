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
  LEFT JOIN shop_orders o ON o.order_id = r.order_id),
batch AS (
SELECT change_id, CASE WHEN reason = 'ok' THEN 'line_insert_accepted' ELSE 'line_insert_rejected' END AS event_type,
       order_id, product_id, ordered_at, TIMESTAMP '2026-07-01 09:30:00' AS logged_at,
       CASE WHEN reason = 'ok' THEN 'Produto ' || coalesce(CAST(product_id AS VARCHAR), '') || ' inserido no pedido ' || coalesce(CAST(order_id AS VARCHAR), '')
            ELSE 'Produto ' || coalesce(CAST(product_id AS VARCHAR), '') || ' não inserido no pedido ' || coalesce(CAST(order_id AS VARCHAR), '') END AS description
FROM d WHERE reason IN ('ok', 'sale_ended')
UNION ALL
SELECT change_id, 'line_created', order_id, product_id, ordered_at, TIMESTAMP '2026-07-01 09:30:00',
       'Pedido ' || coalesce(CAST(order_id AS VARCHAR), '') || ' criado com o produto ' || coalesce(CAST(product_id AS VARCHAR), '')
FROM d WHERE reason = 'ok'
)
SELECT * FROM order_audit
UNION ALL
SELECT * FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM order_audit a WHERE a.event_type = b.event_type AND a.change_id = b.change_id)

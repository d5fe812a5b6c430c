WITH req AS (SELECT DISTINCT * FROM line_changes WHERE op = 'delete'),
d AS (
  SELECT r.change_id, r.line_id, r.order_id, r.product_id,
         o.ordered_at, o.shipped_at, p.sale_end,
         CASE WHEN p.product_id IS NULL THEN 'missing_product'
              WHEN o.order_id IS NULL THEN 'missing_order'
              WHEN o.shipped_at IS NOT NULL THEN 'already_shipped'
              WHEN NOT (date_trunc('second', p.sale_end) < TIMESTAMP '2026-07-01 09:30:00') THEN 'still_on_sale'
              ELSE 'ok' END AS reason
  FROM req r
  LEFT JOIN products p ON p.product_id = r.product_id
  LEFT JOIN shop_orders o ON o.order_id = r.order_id)
SELECT change_id, CASE WHEN reason = 'ok' THEN 'line_delete_accepted' ELSE 'line_delete_rejected' END AS event_type,
       order_id, product_id, ordered_at, TIMESTAMP '2026-07-01 09:30:00' AS logged_at,
       CASE WHEN reason = 'ok' THEN 'Produto ' || coalesce(CAST(product_id AS VARCHAR), '') || ' removido do pedido ' || coalesce(CAST(order_id AS VARCHAR), '')
            ELSE 'Produto ' || coalesce(CAST(product_id AS VARCHAR), '') || ' não pode ser removido do pedido ' || coalesce(CAST(order_id AS VARCHAR), '') END AS description
FROM d WHERE reason NOT IN ('missing_product', 'missing_order')

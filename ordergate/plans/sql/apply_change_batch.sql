WITH p AS (SELECT DISTINCT * FROM order_inserts),
counts AS (SELECT order_id, count(*) AS n FROM p WHERE order_id IS NOT NULL GROUP BY order_id),
new_orders AS (SELECT p.order_id, TIMESTAMP '2026-07-01 09:30:00' AS ordered_at, CAST(NULL AS TIMESTAMP) AS shipped_at, CAST(NULL AS TIMESTAMP) AS received_at,
       p.customer_id, p.customer_account, CAST(NULL AS VARCHAR) AS confirmation_code, p.tax, p.item_count,
       p.goods_total, p.freight_total, p.order_total, p.priority
FROM p JOIN counts c ON c.order_id = p.order_id
WHERE c.n = 1 AND p.order_id NOT IN (SELECT order_id FROM shop_orders)),
orders1 AS (SELECT * FROM shop_orders UNION ALL SELECT * FROM new_orders),
req_ins AS (SELECT DISTINCT * FROM line_changes WHERE op = 'insert'),
d_ins AS (
  SELECT r.change_id, r.line_id, r.order_id, r.product_id, r.quantity,
         o.ordered_at, o.shipped_at, p.sale_end,
         CASE WHEN p.product_id IS NULL THEN 'missing_product'
              WHEN o.order_id IS NULL THEN 'missing_order'
              WHEN date_trunc('second', p.sale_end) <= date_trunc('second', o.ordered_at) THEN 'sale_ended'
              ELSE 'ok' END AS reason
  FROM req_ins r
  LEFT JOIN products p ON p.product_id = r.product_id
  LEFT JOIN orders1 o ON o.order_id = r.order_id),
req_del AS (SELECT DISTINCT * FROM line_changes WHERE op = 'delete'),
d_del AS (
  SELECT r.change_id, r.line_id, r.order_id, r.product_id,
         o.ordered_at, o.shipped_at, p.sale_end,
         CASE WHEN p.product_id IS NULL THEN 'missing_product'
              WHEN o.order_id IS NULL THEN 'missing_order'
              WHEN o.shipped_at IS NOT NULL THEN 'already_shipped'
              WHEN NOT (date_trunc('second', p.sale_end) < TIMESTAMP '2026-07-01 09:30:00') THEN 'still_on_sale'
              ELSE 'ok' END AS reason
  FROM req_del r
  LEFT JOIN products p ON p.product_id = r.product_id
  LEFT JOIN orders1 o ON o.order_id = r.order_id),
chg_upd AS (SELECT DISTINCT * FROM order_changes),
d_upd AS (
  SELECT c.*, s.shipped_at AS stored_shipped_at, s.ordered_at AS stored_ordered_at,
         CAST(CAST(s.order_id IS DISTINCT FROM c.order_id AS INTEGER) + CAST(s.ordered_at IS DISTINCT FROM c.ordered_at AS INTEGER) + CAST(s.shipped_at IS DISTINCT FROM c.shipped_at AS INTEGER) + CAST(s.received_at IS DISTINCT FROM c.received_at AS INTEGER) + CAST(s.customer_id IS DISTINCT FROM c.customer_id AS INTEGER) + CAST(s.customer_account IS DISTINCT FROM c.customer_account AS INTEGER) + CAST(s.confirmation_code IS DISTINCT FROM c.confirmation_code AS INTEGER) + CAST(s.tax IS DISTINCT FROM c.tax AS INTEGER) + CAST(s.item_count IS DISTINCT FROM c.item_count AS INTEGER) + CAST(s.goods_total IS DISTINCT FROM c.goods_total AS INTEGER) + CAST(s.freight_total IS DISTINCT FROM c.freight_total AS INTEGER) + CAST(s.order_total IS DISTINCT FROM c.order_total AS INTEGER) AS INTEGER) AS changed_columns,
         CASE WHEN s.order_id IS NULL THEN 'missing_order'
              WHEN s.shipped_at IS NOT NULL THEN 'already_shipped'
              WHEN coalesce((s.order_id <> c.order_id) OR (s.ordered_at <> c.ordered_at) OR (s.shipped_at <> c.shipped_at) OR (s.received_at <> c.received_at) OR (s.customer_id <> c.customer_id) OR (s.customer_account <> c.customer_account) OR (s.confirmation_code <> c.confirmation_code) OR (s.tax <> c.tax) OR (s.item_count <> c.item_count) OR (s.goods_total <> c.goods_total) OR (s.freight_total <> c.freight_total) OR (s.order_total <> c.order_total), false) THEN 'protected_column'
              ELSE 'ok' END AS reason
  FROM chg_upd c LEFT JOIN orders1 s ON s.order_id = c.target_id)
SELECT change_id, CASE WHEN reason = 'ok' THEN 'line_insert_accepted' ELSE 'line_insert_rejected' END AS event_type,
       order_id, product_id, ordered_at, TIMESTAMP '2026-07-01 09:30:00' AS logged_at,
       CASE WHEN reason = 'ok' THEN 'Produto ' || coalesce(CAST(product_id AS VARCHAR), '') || ' inserido no pedido ' || coalesce(CAST(order_id AS VARCHAR), '')
            ELSE 'Produto ' || coalesce(CAST(product_id AS VARCHAR), '') || ' não inserido no pedido ' || coalesce(CAST(order_id AS VARCHAR), '') END AS description
FROM d_ins WHERE reason IN ('ok', 'sale_ended')
UNION ALL
SELECT change_id, 'line_created', order_id, product_id, ordered_at, TIMESTAMP '2026-07-01 09:30:00',
       'Pedido ' || coalesce(CAST(order_id AS VARCHAR), '') || ' criado com o produto ' || coalesce(CAST(product_id AS VARCHAR), '')
FROM d_ins WHERE reason = 'ok'
UNION ALL
SELECT change_id, CASE WHEN reason = 'ok' THEN 'line_delete_accepted' ELSE 'line_delete_rejected' END AS event_type,
       order_id, product_id, ordered_at, TIMESTAMP '2026-07-01 09:30:00' AS logged_at,
       CASE WHEN reason = 'ok' THEN 'Produto ' || coalesce(CAST(product_id AS VARCHAR), '') || ' removido do pedido ' || coalesce(CAST(order_id AS VARCHAR), '')
            ELSE 'Produto ' || coalesce(CAST(product_id AS VARCHAR), '') || ' não pode ser removido do pedido ' || coalesce(CAST(order_id AS VARCHAR), '') END AS description
FROM d_del WHERE reason NOT IN ('missing_product', 'missing_order')
UNION ALL
SELECT change_id,
       CASE reason WHEN 'ok' THEN 'order_update_accepted' WHEN 'already_shipped' THEN 'order_update_shipped'
                   ELSE 'order_update_protected' END AS event_type,
       target_id AS order_id, CAST(NULL AS BIGINT) AS product_id, stored_ordered_at AS ordered_at, TIMESTAMP '2026-07-01 09:30:00' AS logged_at,
       CASE reason WHEN 'ok' THEN 'Pedido ' || coalesce(CAST(target_id AS VARCHAR), '') || ' atualizado com sucesso!'
                   WHEN 'already_shipped' THEN 'Pedido ' || coalesce(CAST(target_id AS VARCHAR), '') || ' não pode ser atualizado porque já tem data de envio'
                   ELSE 'Pedido ' || coalesce(CAST(target_id AS VARCHAR), '') || ' não pode ser atualizado nesses campos' END AS description
FROM d_upd WHERE reason <> 'missing_order'

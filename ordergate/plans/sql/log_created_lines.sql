WITH req AS (SELECT DISTINCT * FROM line_changes WHERE op = 'insert')
SELECT r.change_id, 'line_created' AS event_type, r.order_id, r.product_id, o.ordered_at, TIMESTAMP '2026-07-01 09:30:00' AS logged_at,
       'Pedido ' || coalesce(CAST(r.order_id AS VARCHAR), '') || ' criado com o produto ' || coalesce(CAST(r.product_id AS VARCHAR), '') AS description
FROM req r LEFT JOIN shop_orders o ON o.order_id = r.order_id

WITH p AS (SELECT DISTINCT * FROM order_inserts),
counts AS (SELECT order_id, count(*) AS n FROM p WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT p.order_id, TIMESTAMP '2026-07-01 09:30:00' AS ordered_at, CAST(NULL AS TIMESTAMP) AS shipped_at, CAST(NULL AS TIMESTAMP) AS received_at,
       p.customer_id, p.customer_account, CAST(NULL AS VARCHAR) AS confirmation_code, p.tax, p.item_count,
       p.goods_total, p.freight_total, p.order_total, p.priority
FROM p JOIN counts c ON c.order_id = p.order_id
WHERE c.n = 1 AND p.order_id NOT IN (SELECT order_id FROM shop_orders)

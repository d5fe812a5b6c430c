SELECT CAST(NULL AS BIGINT) AS order_id, 'null_key' AS problem, count(*) AS rows FROM order_inserts WHERE order_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT order_id, 'repeated_key', count(*) FROM order_inserts WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
UNION ALL
SELECT i.order_id, 'existing_key', count(*) FROM order_inserts i WHERE i.order_id IN (SELECT order_id FROM shop_orders) GROUP BY i.order_id

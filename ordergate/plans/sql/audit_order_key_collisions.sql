SELECT order_id, count(*) AS rows, count(DISTINCT (event_type, change_id)) AS events
FROM order_audit GROUP BY order_id HAVING count(*) >= 2

SELECT event_type, change_id, count(*) AS rows FROM order_audit GROUP BY event_type, change_id HAVING count(*) >= 2

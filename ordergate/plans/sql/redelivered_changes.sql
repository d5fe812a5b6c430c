SELECT 'line_changes' AS feed, change_id, count(*) AS deliveries FROM line_changes GROUP BY change_id HAVING count(*) >= 2
UNION ALL SELECT 'order_changes', change_id, count(*) FROM order_changes GROUP BY change_id HAVING count(*) >= 2
UNION ALL SELECT 'order_patches', seq, count(*) FROM order_patches GROUP BY seq HAVING count(*) >= 2

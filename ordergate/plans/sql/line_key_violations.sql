WITH ins AS (SELECT DISTINCT * FROM line_changes WHERE op = 'insert'),
c AS (SELECT line_id, count(*) AS changes FROM ins GROUP BY line_id)
SELECT line_id, 'repeated_key' AS problem, changes FROM c WHERE changes >= 2
UNION ALL
SELECT line_id, 'existing_key', changes FROM c WHERE line_id IN (SELECT line_id FROM order_lines)

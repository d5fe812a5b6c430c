WITH e AS (SELECT DISTINCT order_id, event_type, change_id, logged_at FROM order_audit)
SELECT order_id, count(DISTINCT (event_type, change_id)) AS events, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
       count(DISTINCT (event_type, change_id)) FILTER (WHERE event_type IN ('line_insert_rejected', 'line_delete_rejected',
              'order_update_shipped', 'order_update_protected')) AS refused_events
FROM e GROUP BY order_id

WITH flagged AS (
  SELECT 'missing_value' AS problem, event_type, change_id FROM order_audit
  WHERE change_id IS NULL OR event_type IS NULL OR order_id IS NULL OR logged_at IS NULL
  UNION ALL
  SELECT 'too_long', event_type, change_id FROM order_audit WHERE length(description) > 500
  UNION ALL
  SELECT 'unknown_event_type', event_type, change_id FROM order_audit
  WHERE event_type IS NULL OR event_type NOT IN ('line_created', 'line_insert_accepted', 'line_insert_rejected',
    'line_delete_accepted', 'line_delete_rejected', 'order_update_accepted', 'order_update_shipped', 'order_update_protected'))
SELECT problem, event_type, change_id, count(*) AS rows FROM flagged GROUP BY ALL

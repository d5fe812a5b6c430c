WITH RECURSIVE c AS (SELECT DISTINCT * FROM order_changes),
ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.target_id ORDER BY c.change_id) AS rn
  FROM c WHERE c.target_id IN (SELECT order_id FROM shop_orders)),
walk AS (
  SELECT o.order_id AS target_id, CAST(0 AS BIGINT) AS rn, CAST(NULL AS BIGINT) AS change_id, CAST(NULL AS VARCHAR) AS reason,
         o.order_id, o.ordered_at, o.shipped_at, o.received_at, o.customer_id, o.customer_account, o.confirmation_code, o.tax, o.item_count, o.goods_total, o.freight_total, o.order_total, o.priority
  FROM shop_orders o WHERE o.order_id IN (SELECT target_id FROM ranked)
  UNION ALL
  SELECT s.target_id, s.rn, s.change_id, s.reason,
         CASE WHEN s.reason = 'ok' THEN s.target_id ELSE s.order_id END,
         CASE WHEN s.reason = 'ok' THEN s.n_ordered_at ELSE s.ordered_at END,
         CASE WHEN s.reason = 'ok' THEN s.n_shipped_at ELSE s.shipped_at END,
         CASE WHEN s.reason = 'ok' THEN s.n_received_at ELSE s.received_at END,
         CASE WHEN s.reason = 'ok' THEN s.n_customer_id ELSE s.customer_id END,
         CASE WHEN s.reason = 'ok' THEN s.n_customer_account ELSE s.customer_account END,
         CASE WHEN s.reason = 'ok' THEN s.n_confirmation_code ELSE s.confirmation_code END,
         CASE WHEN s.reason = 'ok' THEN s.n_tax ELSE s.tax END,
         CASE WHEN s.reason = 'ok' THEN s.n_item_count ELSE s.item_count END,
         CASE WHEN s.reason = 'ok' THEN s.n_goods_total ELSE s.goods_total END,
         CASE WHEN s.reason = 'ok' THEN s.n_freight_total ELSE s.freight_total END,
         CASE WHEN s.reason = 'ok' THEN s.n_order_total ELSE s.order_total END,
         CASE WHEN s.reason = 'ok' THEN s.n_priority ELSE s.priority END
  FROM (
    SELECT w.target_id, x.rn, x.change_id, w.order_id, w.ordered_at, w.shipped_at, w.received_at, w.customer_id, w.customer_account, w.confirmation_code, w.tax, w.item_count, w.goods_total, w.freight_total, w.order_total, w.priority, x.order_id AS n_order_id, x.ordered_at AS n_ordered_at, x.shipped_at AS n_shipped_at, x.received_at AS n_received_at, x.customer_id AS n_customer_id, x.customer_account AS n_customer_account, x.confirmation_code AS n_confirmation_code, x.tax AS n_tax, x.item_count AS n_item_count, x.goods_total AS n_goods_total, x.freight_total AS n_freight_total, x.order_total AS n_order_total, x.priority AS n_priority,
           CASE WHEN w.shipped_at IS NOT NULL THEN 'already_shipped'
                WHEN coalesce(w.order_id <> x.order_id OR w.ordered_at <> x.ordered_at OR w.shipped_at <> x.shipped_at OR w.received_at <> x.received_at OR w.customer_id <> x.customer_id OR w.customer_account <> x.customer_account OR w.confirmation_code <> x.confirmation_code OR w.tax <> x.tax OR w.item_count <> x.item_count OR w.goods_total <> x.goods_total OR w.freight_total <> x.freight_total OR w.order_total <> x.order_total, false) THEN 'protected_column'
                ELSE 'ok' END AS reason
    FROM walk w JOIN ranked x ON x.target_id = w.target_id AND x.rn = w.rn + 1) s
)
SELECT change_id, target_id, reason, reason = 'ok' AS accepted FROM walk WHERE rn > 0
UNION ALL
SELECT change_id, target_id, 'missing_order', false FROM c WHERE target_id NOT IN (SELECT order_id FROM shop_orders)

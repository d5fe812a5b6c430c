WITH RECURSIVE p AS (SELECT DISTINCT * FROM order_patches),
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY p.order_id ORDER BY p.seq) AS rn
  FROM p WHERE p.order_id IN (SELECT order_id FROM shop_orders)),
walk AS (
  SELECT o.order_id, CAST(0 AS BIGINT) AS rn, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS VARCHAR) AS set_col,
         CAST(NULL AS VARCHAR) AS reason,
         o.shipped_at, o.received_at, o.confirmation_code, o.tax, o.priority, o.customer_account
  FROM shop_orders o WHERE o.order_id IN (SELECT order_id FROM ranked)
  UNION ALL
  SELECT s.order_id, s.rn, s.seq, s.set_col, s.reason,
         CASE WHEN s.reason = 'ok' AND s.set_col = 'shipped_at' THEN s.new_shipped_at ELSE s.shipped_at END,
         CASE WHEN s.reason = 'ok' AND s.set_col = 'received_at' THEN s.new_received_at ELSE s.received_at END,
         CASE WHEN s.reason = 'ok' AND s.set_col = 'confirmation_code' THEN s.new_confirmation_code ELSE s.confirmation_code END,
         CASE WHEN s.reason = 'ok' AND s.set_col = 'tax' THEN s.new_tax ELSE s.tax END,
         CASE WHEN s.reason = 'ok' AND s.set_col = 'priority' THEN s.new_priority ELSE s.priority END,
         CASE WHEN s.reason = 'ok' AND s.set_col = 'customer_account' THEN s.new_customer_account ELSE s.customer_account END
  FROM (
    SELECT w.order_id, x.rn, x.seq, x.set_col,
           w.shipped_at, w.received_at, w.confirmation_code, w.tax, w.priority, w.customer_account,
           x.shipped_at AS new_shipped_at, x.received_at AS new_received_at, x.confirmation_code AS new_confirmation_code,
           x.tax AS new_tax, x.priority AS new_priority, x.customer_account AS new_customer_account,
           CASE WHEN w.shipped_at IS NOT NULL THEN 'already_shipped'
                WHEN coalesce(CASE x.set_col
                       WHEN 'shipped_at' THEN w.shipped_at <> x.shipped_at
                       WHEN 'received_at' THEN w.received_at <> x.received_at
                       WHEN 'confirmation_code' THEN w.confirmation_code <> x.confirmation_code
                       WHEN 'tax' THEN w.tax <> x.tax
                       WHEN 'customer_account' THEN w.customer_account <> x.customer_account
                       ELSE false END, false) THEN 'protected_column'
                ELSE 'ok' END AS reason
    FROM walk w JOIN ranked x ON x.order_id = w.order_id AND x.rn = w.rn + 1) s
),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY rn DESC) = 1)
SELECT s.order_id, s.ordered_at,
       coalesce2.shipped_at, coalesce2.received_at, s.customer_id, coalesce2.customer_account, coalesce2.confirmation_code,
       coalesce2.tax, s.item_count, s.goods_total, s.freight_total, s.order_total, coalesce2.priority
FROM shop_orders s
JOIN (SELECT s2.order_id,
             CASE WHEN l.order_id IS NULL THEN s2.shipped_at ELSE l.shipped_at END AS shipped_at,
             CASE WHEN l.order_id IS NULL THEN s2.received_at ELSE l.received_at END AS received_at,
             CASE WHEN l.order_id IS NULL THEN s2.customer_account ELSE l.customer_account END AS customer_account,
             CASE WHEN l.order_id IS NULL THEN s2.confirmation_code ELSE l.confirmation_code END AS confirmation_code,
             CASE WHEN l.order_id IS NULL THEN s2.tax ELSE l.tax END AS tax,
             CASE WHEN l.order_id IS NULL THEN s2.priority ELSE l.priority END AS priority
      FROM shop_orders s2 LEFT JOIN last l ON l.order_id = s2.order_id) coalesce2 ON coalesce2.order_id = s.order_id

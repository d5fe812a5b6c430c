WITH chg AS (SELECT DISTINCT * FROM order_changes),
d AS (
  SELECT c.*, s.shipped_at AS stored_shipped_at, s.ordered_at AS stored_ordered_at,
         CAST(CAST(s.order_id IS DISTINCT FROM c.order_id AS INTEGER) + CAST(s.ordered_at IS DISTINCT FROM c.ordered_at AS INTEGER) + CAST(s.shipped_at IS DISTINCT FROM c.shipped_at AS INTEGER) + CAST(s.received_at IS DISTINCT FROM c.received_at AS INTEGER) + CAST(s.customer_id IS DISTINCT FROM c.customer_id AS INTEGER) + CAST(s.customer_account IS DISTINCT FROM c.customer_account AS INTEGER) + CAST(s.confirmation_code IS DISTINCT FROM c.confirmation_code AS INTEGER) + CAST(s.tax IS DISTINCT FROM c.tax AS INTEGER) + CAST(s.item_count IS DISTINCT FROM c.item_count AS INTEGER) + CAST(s.goods_total IS DISTINCT FROM c.goods_total AS INTEGER) + CAST(s.freight_total IS DISTINCT FROM c.freight_total AS INTEGER) + CAST(s.order_total IS DISTINCT FROM c.order_total AS INTEGER) AS INTEGER) AS changed_columns,
         CASE WHEN s.order_id IS NULL THEN 'missing_order'
              WHEN s.shipped_at IS NOT NULL THEN 'already_shipped'
              WHEN coalesce((s.order_id <> c.order_id) OR (s.ordered_at <> c.ordered_at) OR (s.shipped_at <> c.shipped_at) OR (s.received_at <> c.received_at) OR (s.customer_id <> c.customer_id) OR (s.customer_account <> c.customer_account) OR (s.confirmation_code <> c.confirmation_code) OR (s.tax <> c.tax) OR (s.item_count <> c.item_count) OR (s.goods_total <> c.goods_total) OR (s.freight_total <> c.freight_total) OR (s.order_total <> c.order_total), false) THEN 'protected_column'
              ELSE 'ok' END AS reason
  FROM chg c LEFT JOIN shop_orders s ON s.order_id = c.target_id)
SELECT change_id, target_id, order_id, stored_shipped_at, changed_columns, reason, reason = 'ok' AS accepted FROM d

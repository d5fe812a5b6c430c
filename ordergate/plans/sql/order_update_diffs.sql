WITH chg AS (SELECT DISTINCT * FROM order_changes)
SELECT c.change_id, c.target_id, 'order_id' AS column_name,
  CASE WHEN s.order_id IS NOT NULL AND c.order_id IS NOT NULL THEN 'changed' WHEN c.order_id IS NULL THEN 'set_null' ELSE 'from_null' END AS kind
FROM chg c JOIN shop_orders s ON s.order_id = c.target_id WHERE s.order_id IS DISTINCT FROM c.order_id
UNION ALL
SELECT c.change_id, c.target_id, 'ordered_at' AS column_name,
  CASE WHEN s.ordered_at IS NOT NULL AND c.ordered_at IS NOT NULL THEN 'changed' WHEN c.ordered_at IS NULL THEN 'set_null' ELSE 'from_null' END AS kind
FROM chg c JOIN shop_orders s ON s.order_id = c.target_id WHERE s.ordered_at IS DISTINCT FROM c.ordered_at
UNION ALL
SELECT c.change_id, c.target_id, 'shipped_at' AS column_name,
  CASE WHEN s.shipped_at IS NOT NULL AND c.shipped_at IS NOT NULL THEN 'changed' WHEN c.shipped_at IS NULL THEN 'set_null' ELSE 'from_null' END AS kind
FROM chg c JOIN shop_orders s ON s.order_id = c.target_id WHERE s.shipped_at IS DISTINCT FROM c.shipped_at
UNION ALL
SELECT c.change_id, c.target_id, 'received_at' AS column_name,
  CASE WHEN s.received_at IS NOT NULL AND c.received_at IS NOT NULL THEN 'changed' WHEN c.received_at IS NULL THEN 'set_null' ELSE 'from_null' END AS kind
FROM chg c JOIN shop_orders s ON s.order_id = c.target_id WHERE s.received_at IS DISTINCT FROM c.received_at
UNION ALL
SELECT c.change_id, c.target_id, 'customer_id' AS column_name,
  CASE WHEN s.customer_id IS NOT NULL AND c.customer_id IS NOT NULL THEN 'changed' WHEN c.customer_id IS NULL THEN 'set_null' ELSE 'from_null' END AS kind
FROM chg c JOIN shop_orders s ON s.order_id = c.target_id WHERE s.customer_id IS DISTINCT FROM c.customer_id
UNION ALL
SELECT c.change_id, c.target_id, 'customer_account' AS column_name,
  CASE WHEN s.customer_account IS NOT NULL AND c.customer_account IS NOT NULL THEN 'changed' WHEN c.customer_account IS NULL THEN 'set_null' ELSE 'from_null' END AS kind
FROM chg c JOIN shop_orders s ON s.order_id = c.target_id WHERE s.customer_account IS DISTINCT FROM c.customer_account
UNION ALL
SELECT c.change_id, c.target_id, 'confirmation_code' AS column_name,
  CASE WHEN s.confirmation_code IS NOT NULL AND c.confirmation_code IS NOT NULL THEN 'changed' WHEN c.confirmation_code IS NULL THEN 'set_null' ELSE 'from_null' END AS kind
FROM chg c JOIN shop_orders s ON s.order_id = c.target_id WHERE s.confirmation_code IS DISTINCT FROM c.confirmation_code
UNION ALL
SELECT c.change_id, c.target_id, 'tax' AS column_name,
  CASE WHEN s.tax IS NOT NULL AND c.tax IS NOT NULL THEN 'changed' WHEN c.tax IS NULL THEN 'set_null' ELSE 'from_null' END AS kind
FROM chg c JOIN shop_orders s ON s.order_id = c.target_id WHERE s.tax IS DISTINCT FROM c.tax
UNION ALL
SELECT c.change_id, c.target_id, 'item_count' AS column_name,
  CASE WHEN s.item_count IS NOT NULL AND c.item_count IS NOT NULL THEN 'changed' WHEN c.item_count IS NULL THEN 'set_null' ELSE 'from_null' END AS kind
FROM chg c JOIN shop_orders s ON s.order_id = c.target_id WHERE s.item_count IS DISTINCT FROM c.item_count
UNION ALL
SELECT c.change_id, c.target_id, 'goods_total' AS column_name,
  CASE WHEN s.goods_total IS NOT NULL AND c.goods_total IS NOT NULL THEN 'changed' WHEN c.goods_total IS NULL THEN 'set_null' ELSE 'from_null' END AS kind
FROM chg c JOIN shop_orders s ON s.order_id = c.target_id WHERE s.goods_total IS DISTINCT FROM c.goods_total
UNION ALL
SELECT c.change_id, c.target_id, 'freight_total' AS column_name,
  CASE WHEN s.freight_total IS NOT NULL AND c.freight_total IS NOT NULL THEN 'changed' WHEN c.freight_total IS NULL THEN 'set_null' ELSE 'from_null' END AS kind
FROM chg c JOIN shop_orders s ON s.order_id = c.target_id WHERE s.freight_total IS DISTINCT FROM c.freight_total
UNION ALL
SELECT c.change_id, c.target_id, 'order_total' AS column_name,
  CASE WHEN s.order_total IS NOT NULL AND c.order_total IS NOT NULL THEN 'changed' WHEN c.order_total IS NULL THEN 'set_null' ELSE 'from_null' END AS kind
FROM chg c JOIN shop_orders s ON s.order_id = c.target_id WHERE s.order_total IS DISTINCT FROM c.order_total

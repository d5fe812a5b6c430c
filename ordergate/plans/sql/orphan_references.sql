SELECT 'order_lines' AS source_table, 'order_id' AS source_column, count(*) AS rows,
  count(*) FILTER (WHERE t.order_id IS NULL) AS null_rows,
  count(*) FILTER (WHERE t.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders x WHERE x.order_id = t.order_id)) AS orphan_rows
FROM order_lines t
UNION ALL
SELECT 'line_changes' AS source_table, 'order_id' AS source_column, count(*) AS rows,
  count(*) FILTER (WHERE t.order_id IS NULL) AS null_rows,
  count(*) FILTER (WHERE t.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders x WHERE x.order_id = t.order_id)) AS orphan_rows
FROM line_changes t
UNION ALL
SELECT 'order_changes' AS source_table, 'target_id' AS source_column, count(*) AS rows,
  count(*) FILTER (WHERE t.target_id IS NULL) AS null_rows,
  count(*) FILTER (WHERE t.target_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders x WHERE x.order_id = t.target_id)) AS orphan_rows
FROM order_changes t
UNION ALL
SELECT 'order_patches' AS source_table, 'order_id' AS source_column, count(*) AS rows,
  count(*) FILTER (WHERE t.order_id IS NULL) AS null_rows,
  count(*) FILTER (WHERE t.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders x WHERE x.order_id = t.order_id)) AS orphan_rows
FROM order_patches t
UNION ALL
SELECT 'order_audit' AS source_table, 'order_id' AS source_column, count(*) AS rows,
  count(*) FILTER (WHERE t.order_id IS NULL) AS null_rows,
  count(*) FILTER (WHERE t.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders x WHERE x.order_id = t.order_id)) AS orphan_rows
FROM order_audit t
UNION ALL
SELECT 'order_lines' AS source_table, 'product_id' AS source_column, count(*) AS rows,
  count(*) FILTER (WHERE t.product_id IS NULL) AS null_rows,
  count(*) FILTER (WHERE t.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products x WHERE x.product_id = t.product_id)) AS orphan_rows
FROM order_lines t
UNION ALL
SELECT 'line_changes' AS source_table, 'product_id' AS source_column, count(*) AS rows,
  count(*) FILTER (WHERE t.product_id IS NULL) AS null_rows,
  count(*) FILTER (WHERE t.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products x WHERE x.product_id = t.product_id)) AS orphan_rows
FROM line_changes t
UNION ALL
SELECT 'order_audit' AS source_table, 'product_id' AS source_column, count(*) AS rows,
  count(*) FILTER (WHERE t.product_id IS NULL) AS null_rows,
  count(*) FILTER (WHERE t.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products x WHERE x.product_id = t.product_id)) AS orphan_rows
FROM order_audit t

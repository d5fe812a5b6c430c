SELECT product_id, 'ends_before_start' AS problem FROM products WHERE sale_end < sale_start
UNION ALL SELECT product_id, 'missing_sale_start' FROM products WHERE sale_start IS NULL

SELECT product_id, product_name,
       date_trunc('second', sale_start + (date_trunc('day', TIMESTAMP '2026-07-01 09:30:00') - (SELECT max(ordered_at) FROM shop_orders))) + INTERVAL 410 DAY AS sale_start,
       date_trunc('second', sale_end + (date_trunc('day', TIMESTAMP '2026-07-01 09:30:00') - (SELECT max(ordered_at) FROM shop_orders))) + INTERVAL 500 DAY AS sale_end
FROM products

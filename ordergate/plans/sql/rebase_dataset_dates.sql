WITH s AS (SELECT epoch_us(date_trunc('day', TIMESTAMP '2026-07-01 09:30:00')) - epoch_us(max(ordered_at)) AS us FROM shop_orders),
a AS (SELECT us, abs(us) AS m FROM s)
SELECT CAST(CAST(us AS DECIMAL(24,6)) / 1000000 AS DECIMAL(18,6)) AS delta_seconds,
       'Avançou ' || CASE WHEN us < 0 THEN '-' ELSE '+' END ||
       printf('%05d %02d:%02d:%02d.%06d', m // 86400000000, (m // 3600000000) % 24, (m // 60000000) % 60, (m // 1000000) % 60, m % 1000000)
       || ' dias.' AS message,
       (SELECT count(*) FROM shop_orders) AS orders_shifted, (SELECT count(*) FROM products) AS products_shifted
FROM a

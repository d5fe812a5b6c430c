SELECT order_id, goods_total, freight_total, tax, order_total,
       CAST(order_total - (goods_total + freight_total + tax) AS DECIMAL(18,2)) AS difference
FROM shop_orders
WHERE goods_total + freight_total + tax <> order_total

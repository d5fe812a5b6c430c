SELECT order_id, TIMESTAMP '2026-07-01 09:30:00' AS ordered_at, CAST(NULL AS TIMESTAMP) AS shipped_at, CAST(NULL AS TIMESTAMP) AS received_at,
       customer_id, customer_account, CAST(NULL AS VARCHAR) AS confirmation_code, tax, item_count, goods_total,
       freight_total, order_total, priority, event_at, arrived_at
FROM order_inserts

WITH p AS (SELECT DISTINCT * FROM order_patches)
SELECT a.seq, a.order_id, a.arrived_at, max(b.seq) AS overtaken_by
FROM p a JOIN p b ON b.order_id = a.order_id AND b.seq > a.seq AND b.arrived_at < a.arrived_at
GROUP BY a.seq, a.order_id, a.arrived_at

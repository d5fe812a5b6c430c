SELECT CAST(logged_at AS DATE) AS log_date, event_type, count(DISTINCT change_id) AS events, count(*) AS rows
FROM order_audit GROUP BY ALL

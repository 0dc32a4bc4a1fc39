SELECT order_id, COUNT(*) AS n_records FROM raw_orders WHERE order_id IS NOT NULL
GROUP BY order_id HAVING COUNT(*) > 1

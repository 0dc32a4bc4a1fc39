SELECT * FROM raw_orders WHERE status = 'completed' AND country = 'UK'

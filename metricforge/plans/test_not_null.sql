SELECT * FROM raw_orders WHERE amount IS NULL

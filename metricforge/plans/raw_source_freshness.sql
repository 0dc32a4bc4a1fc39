WITH t AS (
  SELECT 'raw_customers' AS table_name, MAX(_loaded_at) AS max_loaded_at FROM raw_customers
  UNION ALL SELECT 'raw_orders', MAX(_loaded_at) FROM raw_orders
  UNION ALL SELECT 'raw_payments', MAX(_loaded_at) FROM raw_payments),
a AS (SELECT *, (epoch_us(TIMESTAMP '2024-07-01 06:00:00') - epoch_us(max_loaded_at)) / 3600000000.0 AS age_hours FROM t)
SELECT *, 24 AS warn_after_hours, 36 AS error_after_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 36 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM a

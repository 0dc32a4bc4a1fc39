WITH so AS (SELECT order_id, customer_id FROM raw_orders),
r AS (
  SELECT 'not_null_raw_customers_customer_id' AS test_name, 'raw_customers' AS table_name, 'customer_id' AS column_name,
         (SELECT COUNT(*) FROM raw_customers WHERE customer_id IS NULL) AS failures, 'error' AS severity
  UNION ALL SELECT 'unique_raw_customers_customer_id', 'raw_customers', 'customer_id',
         (SELECT COUNT(*) FROM (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)), 'error'
  UNION ALL SELECT 'not_null_raw_customers_email', 'raw_customers', 'email',
         (SELECT COUNT(*) FROM raw_customers WHERE email IS NULL), 'error'
  UNION ALL SELECT 'relationships_raw_customers_email', 'raw_customers', 'email',
         (SELECT COUNT(*) FROM raw_customers c WHERE c.email IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM so WHERE so.customer_id = c.email)), 'warn'
  UNION ALL SELECT 'not_null_raw_orders_order_id', 'raw_orders', 'order_id',
         (SELECT COUNT(*) FROM raw_orders WHERE order_id IS NULL), 'error'
  UNION ALL SELECT 'unique_raw_orders_order_id', 'raw_orders', 'order_id',
         (SELECT COUNT(*) FROM (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)), 'error'
  UNION ALL SELECT 'relationships_raw_orders_customer_id', 'raw_orders', 'customer_id',
         (SELECT COUNT(*) FROM raw_orders o WHERE o.customer_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)), 'error'
  UNION ALL SELECT 'not_null_raw_orders_amount', 'raw_orders', 'amount',
         (SELECT COUNT(*) FROM raw_orders WHERE amount IS NULL), 'error'
  UNION ALL SELECT 'not_null_raw_payments_payment_id', 'raw_payments', 'payment_id',
         (SELECT COUNT(*) FROM raw_payments WHERE payment_id IS NULL), 'error'
  UNION ALL SELECT 'unique_raw_payments_payment_id', 'raw_payments', 'payment_id',
         (SELECT COUNT(*) FROM (SELECT payment_id FROM raw_payments WHERE payment_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)), 'error'
  UNION ALL SELECT 'relationships_raw_payments_order_id', 'raw_payments', 'order_id',
         (SELECT COUNT(*) FROM raw_payments p WHERE p.order_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM so WHERE so.order_id = p.order_id)), 'error'
)
SELECT test_name, table_name, column_name, CAST(failures AS BIGINT) AS failures, severity,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM r

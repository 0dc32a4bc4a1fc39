SELECT o.* FROM raw_orders AS o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_customers AS c WHERE c.customer_id = o.customer_id)

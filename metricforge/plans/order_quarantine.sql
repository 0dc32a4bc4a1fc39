SELECT o.*,
       list_filter([
         CASE WHEN o.amount IS NULL THEN 'missing_amount' END,
         CASE WHEN o.status IS NOT NULL AND o.status NOT IN ('completed', 'processing', 'returned', 'cancelled')
              THEN 'unknown_status' END,
         CASE WHEN o.customer_id IS NOT NULL
                   AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)
              THEN 'orphan_customer' END
       ], lambda x: x IS NOT NULL) AS reasons
FROM raw_orders o

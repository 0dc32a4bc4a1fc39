WITH o AS (
  SELECT customer_id, year(order_date) * 4 + quarter(order_date) AS q,
         'Q' || quarter(order_date - INTERVAL 3 MONTH) || '-' || year(order_date - INTERVAL 3 MONTH) AS label,
         COALESCE(amount, 0) * CASE WHEN country = 'UK' THEN 1.22 WHEN country = 'CA' THEN 0.75 WHEN country = 'AU' THEN 0.68 ELSE 1.00 END AS usd
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC) AS rn FROM raw_orders)
  WHERE rn = 1 AND status = 'completed' AND customer_id IS NOT NULL
), s AS (SELECT customer_id, q, SUM(usd) AS usd FROM o GROUP BY 1, 2),
quarters AS (SELECT DISTINCT q, label FROM o),
pairs AS (
  SELECT quarters.q, label, c.customer_id, n.usd AS now, b.usd AS before,
         EXISTS (SELECT 1 FROM s e WHERE e.customer_id = c.customer_id AND e.q < quarters.q) AS known
  FROM quarters CROSS JOIN (SELECT DISTINCT customer_id FROM s) c
  LEFT JOIN s n ON n.customer_id = c.customer_id AND n.q = quarters.q
  LEFT JOIN s b ON b.customer_id = c.customer_id AND b.q = quarters.q - 1
)
SELECT label AS fiscal_quarter, COALESCE(SUM(before), 0) AS opening_usd,
       COALESCE(SUM(now) FILTER (WHERE before IS NULL AND NOT known), 0) AS new_usd,
       COALESCE(SUM(now) FILTER (WHERE before IS NULL AND known), 0) AS returning_usd,
       COALESCE(SUM(now - before) FILTER (WHERE now > before), 0) AS growth_usd,
       COALESCE(SUM(now - before) FILTER (WHERE now < before), 0) AS decline_usd,
       COALESCE(-SUM(before) FILTER (WHERE now IS NULL), 0) AS lost_usd, COALESCE(SUM(now), 0) AS closing_usd,
       COUNT(*) FILTER (WHERE now IS NOT NULL AND before IS NULL AND NOT known) AS new_customers,
       COUNT(*) FILTER (WHERE now IS NOT NULL AND before IS NULL AND known) AS returning_customers,
       COUNT(*) FILTER (WHERE now IS NULL AND before IS NOT NULL) AS lost_customers
FROM pairs GROUP BY q, label

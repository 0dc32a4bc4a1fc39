WITH cur AS (
  SELECT DISTINCT ON (order_id) * FROM raw_orders ORDER BY order_id, _loaded_at DESC),
o AS (
  SELECT *, CAST(COALESCE(amount, 0) * CASE country WHEN 'UK' THEN 1.22 WHEN 'CA' THEN 0.75
              WHEN 'AU' THEN 0.68 ELSE 1.0 END AS DECIMAL(38,4)) AS usd
  FROM cur WHERE status = 'completed' AND customer_id IN (SELECT customer_id FROM raw_customers)),
t AS (
  SELECT DISTINCT ON (o.order_id) o.order_id, o.order_date, o.usd, c.customer_tier
  FROM o JOIN raw_customers c USING (customer_id)
  ORDER BY o.order_id, (epoch_us(c._loaded_at) < epoch_us(CAST(o.order_date + 1 AS TIMESTAMP))) DESC,
           CASE WHEN epoch_us(c._loaded_at) < epoch_us(CAST(o.order_date + 1 AS TIMESTAMP)) THEN -epoch_us(c._loaded_at) ELSE epoch_us(c._loaded_at) END)
SELECT 'Q' || quarter(order_date - INTERVAL 3 MONTH) || '-' || year(order_date - INTERVAL 3 MONTH) AS order_fiscal_quarter,
       customer_tier, COUNT(*) AS orders, CAST(SUM(usd) AS DECIMAL(38,4)) AS revenue_usd
FROM t GROUP BY ALL

WITH cur AS (
  SELECT DISTINCT ON (order_id) * FROM raw_orders ORDER BY order_id, _loaded_at DESC),
o AS (
  SELECT *, CASE WHEN status = 'completed' THEN CAST(COALESCE(amount, 0) * CASE country WHEN 'UK' THEN 1.22
              WHEN 'CA' THEN 0.75 WHEN 'AU' THEN 0.68 ELSE 1.0 END AS DECIMAL(38,4)) ELSE 0 END AS usd
  FROM cur WHERE customer_id IS NOT NULL),
c AS (
  SELECT customer_id, SUM(CASE WHEN order_date < DATE '2023-07-01' THEN usd ELSE 0 END) AS past,
         SUM(CASE WHEN order_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30' THEN usd ELSE 0 END) AS actual,
         date_diff('month', MIN(order_date), DATE '2023-07-01') AS months
  FROM o GROUP BY customer_id HAVING MIN(order_date) < DATE '2023-07-01')
SELECT CASE WHEN past >= 1000 THEN 'High Value' WHEN past >= 500 THEN 'Medium Value' ELSE 'Low Value' END AS value_segment,
       COUNT(*) AS customers, SUM(12 * CAST(past AS DOUBLE) / months) AS projected_usd,
       CAST(SUM(actual) AS DECIMAL(38,4)) AS actual_usd,
       AVG(ABS(12 * CAST(past AS DOUBLE) / months - CAST(actual AS DOUBLE))) AS mean_abs_error
FROM c GROUP BY ALL

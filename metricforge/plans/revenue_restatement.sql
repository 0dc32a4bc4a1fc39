WITH runs AS (
  SELECT CAST(r AS DATE) AS run_date, r + INTERVAL 6 HOUR AS run_at
  FROM generate_series(TIMESTAMP '2021-05-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH) t(r)
), o AS (
  SELECT DISTINCT order_id, CAST(_loaded_at AS TIMESTAMP) AS loaded, order_date, CAST(date_trunc('month', order_date) AS DATE) AS order_month, status,
         COALESCE(amount, 0) * CASE WHEN country = 'UK' THEN 1.22 WHEN country = 'CA' THEN 0.75 WHEN country = 'AU' THEN 0.68 ELSE 1.00 END AS usd
  FROM raw_orders
), known AS (
  SELECT run_date, order_id, max_by(order_month, loaded) AS order_month, max_by(order_date, loaded) AS order_date,
         arg_max_null(status, loaded) AS status, max_by(usd, loaded) AS usd
  FROM runs JOIN o ON loaded < run_at GROUP BY run_date, order_id
), report AS (
  SELECT m.order_month, r.run_date, COUNT(k.order_id) AS completed_orders, COALESCE(SUM(k.usd), 0) AS revenue_usd,
         COALESCE(SUM(k.usd) FILTER (WHERE k.order_date < r.run_date - 90), 0) AS old_usd,
         COALESCE(SUM(k.usd) FILTER (WHERE k.order_date < CAST(r.run_date + INTERVAL 1 MONTH AS DATE) - 90), 0) AS old_next
  FROM (SELECT DISTINCT order_month FROM o) m JOIN runs r ON r.run_date > m.order_month
  LEFT JOIN known k ON k.run_date = r.run_date AND k.order_month = m.order_month AND k.status = 'completed'
  GROUP BY 1, 2
)
SELECT order_month, run_date, completed_orders, revenue_usd,
       revenue_usd - LAG(revenue_usd) OVER w AS change_usd, old_usd - LAG(old_next) OVER w AS missed_usd
FROM report WINDOW w AS (PARTITION BY order_month ORDER BY run_date)

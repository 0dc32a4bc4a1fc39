WITH d AS (
  SELECT country, order_date,
         CAST(SUM(COALESCE(amount, 0) * CASE WHEN country = 'UK' THEN 1.22 WHEN country = 'CA' THEN 0.75
                                             WHEN country = 'AU' THEN 0.68 ELSE 1.00 END) AS DECIMAL(38, 4)) AS daily_revenue_usd
  FROM raw_orders WHERE status = 'completed' GROUP BY 1, 2
)
SELECT country, order_date, daily_revenue_usd,
       CAST(SUM(daily_revenue_usd) OVER w AS DECIMAL(38, 4)) AS rolling_sum_usd,
       CAST(COUNT(*) OVER w AS INTEGER) AS days_in_window,
       CAST(SUM(daily_revenue_usd) OVER w AS DOUBLE) / COUNT(*) OVER w AS rolling_mean_usd,
       STDDEV_SAMP(CAST(daily_revenue_usd AS DOUBLE)) OVER w AS rolling_stddev_usd
FROM d
WINDOW w AS (PARTITION BY country ORDER BY order_date RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)

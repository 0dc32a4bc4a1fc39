WITH d AS (
  SELECT team_id, metric_date, SUM(CASE WHEN isnan(build_minutes) THEN NULL ELSE build_minutes END) AS daily_value
  FROM daily_metrics GROUP BY team_id, metric_date
)
SELECT team_id, metric_date, daily_value,
       SUM(daily_value) OVER w AS rolling_sum,
       CAST(COUNT(daily_value) OVER w AS INTEGER) AS days_in_window,
       SUM(daily_value) OVER w / NULLIF(COUNT(daily_value) OVER w, 0) AS rolling_mean,
       STDDEV_SAMP(daily_value) OVER w AS rolling_stddev
FROM d
WINDOW w AS (PARTITION BY team_id ORDER BY metric_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)

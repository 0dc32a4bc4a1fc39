WITH w AS (
  SELECT failed_builds AS v, AVG(failed_builds) OVER () AS mu
  FROM daily_metrics WHERE metric_date >= DATE '2024-06-30' - 28
), b AS (
  SELECT AVG(v) AS mean_val,
         CASE WHEN COUNT(v) >= 2 THEN sqrt(SUM((v - mu) * (v - mu)) / (COUNT(v) - 1)) END AS stddev_val
  FROM w
), s AS (
  SELECT m.metric_date, m.failed_builds, b.mean_val, b.stddev_val,
         (m.failed_builds - b.mean_val) / NULLIF(b.stddev_val, 0) AS z_score
  FROM daily_metrics m, b WHERE m.metric_date = DATE '2024-06-30'
)
SELECT *, true AS is_anomaly, 'failed_builds' AS metric_name FROM s WHERE abs(z_score) > 3.0

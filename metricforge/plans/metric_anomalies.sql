SELECT * FROM (
WITH m AS (SELECT *, CASE WHEN isnan(build_minutes) THEN NULL ELSE build_minutes END AS v FROM daily_metrics),
w AS (
  SELECT team_id, service, v, AVG(v) OVER (PARTITION BY team_id, service) AS mu
  FROM m WHERE metric_date >= DATE '2024-06-30' - 28
), b AS (
  SELECT team_id, service, AVG(v) AS mean_val,
         CASE WHEN COUNT(v) >= 2 THEN sqrt(SUM((v - mu) * (v - mu)) / (COUNT(v) - 1)) END AS stddev_val
  FROM w GROUP BY team_id, service
), s AS (
  SELECT m.team_id, m.service, m.metric_date, m.v AS build_minutes, b.mean_val, b.stddev_val,
         (m.v - b.mean_val) / NULLIF(b.stddev_val, 0) AS z_score
  FROM m JOIN b ON m.team_id = b.team_id AND m.service = b.service
  WHERE m.metric_date = DATE '2024-06-30'
)
SELECT *, COALESCE(abs(z_score) > 3.0, false) AS is_anomaly, 'build_minutes' AS metric_name FROM s
) AS z
WHERE is_anomaly

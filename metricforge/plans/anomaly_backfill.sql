WITH m AS (SELECT *, CASE WHEN isnan(build_minutes) THEN NULL ELSE build_minutes END AS v FROM daily_metrics),
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2024-06-01', DATE '2024-07-01', INTERVAL 1 DAY) AS t(d)),
w AS (
  SELECT days.d, m.team_id, m.service, m.v, AVG(m.v) OVER (PARTITION BY days.d, m.team_id, m.service) AS mu
  FROM days JOIN m ON m.metric_date BETWEEN days.d - 28 AND days.d - 1
), b AS (
  SELECT d, team_id, service, AVG(v) AS mean_val,
         CASE WHEN COUNT(v) >= 2 THEN sqrt(SUM((v - mu) * (v - mu)) / (COUNT(v) - 1)) END AS stddev_val
  FROM w GROUP BY d, team_id, service
), s AS (
  SELECT m.team_id, m.service, m.metric_date, m.v AS build_minutes, b.mean_val, b.stddev_val,
         (m.v - b.mean_val) / NULLIF(b.stddev_val, 0) AS z_score
  FROM m JOIN b ON b.d = m.metric_date AND m.team_id = b.team_id AND m.service = b.service
)
SELECT *, true AS is_anomaly, 'build_minutes' AS metric_name FROM s WHERE abs(z_score) > 3.0

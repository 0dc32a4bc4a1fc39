WITH fc AS (SELECT DISTINCT * FROM file_changes WHERE file_path IS NOT NULL),
c AS (SELECT DISTINCT commit_id, CAST(committed_at AS DATE) AS metric_date FROM git_commits),
d AS (
  SELECT split_part(fc.file_path, '/', 1) AS top_directory, c.metric_date,
         CAST(SUM(COALESCE(fc.lines_added, 0) + COALESCE(fc.lines_deleted, 0)) AS BIGINT) AS lines_changed
  FROM fc JOIN c ON fc.commit_id = c.commit_id GROUP BY 1, 2
), w AS (
  SELECT top_directory, lines_changed AS v, AVG(lines_changed) OVER (PARTITION BY top_directory) AS mu
  FROM d WHERE metric_date >= DATE '2024-06-30' - 28
), b AS (
  SELECT top_directory, AVG(v) AS mean_val,
         CASE WHEN COUNT(v) >= 2 THEN sqrt(SUM((v - mu) * (v - mu)) / (COUNT(v) - 1)) END AS stddev_val
  FROM w GROUP BY top_directory
), s AS (
  SELECT d.top_directory, d.metric_date, d.lines_changed, b.mean_val, b.stddev_val,
         (d.lines_changed - b.mean_val) / NULLIF(b.stddev_val, 0) AS z_score
  FROM d JOIN b ON d.top_directory = b.top_directory WHERE d.metric_date = DATE '2024-06-30'
)
SELECT *, true AS is_anomaly, 'lines_changed' AS metric_name FROM s WHERE abs(z_score) > 3.0

WITH t AS (
  SELECT 'git_commits' AS table_name, MAX(_loaded_at) AS max_loaded_at, 24 AS warn_after_hours, 36 AS error_after_hours FROM git_commits
  UNION ALL SELECT 'pull_requests', MAX(_loaded_at), 12, 36 FROM pull_requests
  UNION ALL SELECT 'file_changes', MAX(_loaded_at), 24, 36 FROM file_changes
), a AS (
  SELECT *, (epoch_us(TIMESTAMPTZ '2024-07-01 06:00:00+00') - epoch_us(max_loaded_at)) / 3600000000.0 AS age_hours FROM t
)
SELECT table_name, max_loaded_at, age_hours, CAST(warn_after_hours AS INTEGER) AS warn_after_hours,
       CAST(error_after_hours AS INTEGER) AS error_after_hours,
       CASE WHEN age_hours IS NULL OR age_hours > error_after_hours THEN 'error'
            WHEN age_hours > warn_after_hours THEN 'warn' ELSE 'pass' END AS status
FROM a

WITH b AS (
  SELECT DISTINCT d.deployment_id, d.failed, split_part(f.file_path, '/', 1) AS top_directory
  FROM deployments d JOIN file_changes f ON f.commit_id = d.commit_id WHERE f.file_path IS NOT NULL),
i AS (SELECT DISTINCT ON (incident_id) * FROM incidents ORDER BY incident_id, _loaded_at DESC),
m AS (
  SELECT top_directory, COUNT(*) AS incidents, AVG((epoch_us(resolved_at) - epoch_us(opened_at)) / 3600000000.0) AS mttr_hours
  FROM b JOIN i USING (deployment_id) GROUP BY 1)
SELECT b.top_directory, COUNT(*) AS deployments, COUNT(*) FILTER (WHERE failed) AS failed,
       CAST(COUNT(*) FILTER (WHERE failed) AS DOUBLE) / NULLIF(COUNT(failed), 0) AS failure_rate,
       COALESCE(ANY_VALUE(m.incidents), 0) AS incidents, ANY_VALUE(m.mttr_hours) AS mttr_hours
FROM b LEFT JOIN m USING (top_directory) GROUP BY 1

WITH d AS (
  SELECT service, CAST(date_trunc('week', deployed_at) AS DATE) AS week_start, COUNT(*) AS deployments,
         MEDIAN((epoch_us(deployed_at) - epoch_us(committed_at)) / 3600000000.0) AS median_lead_hours,
         CAST(COUNT(*) FILTER (WHERE failed) AS DOUBLE) / NULLIF(COUNT(failed), 0) AS change_failure_rate
  FROM deployments GROUP BY 1, 2
), cur AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY incident_id ORDER BY _loaded_at DESC) AS rn FROM incidents)
  WHERE rn = 1 AND resolved_at IS NOT NULL
), i AS (
  SELECT service, CAST(date_trunc('week', opened_at) AS DATE) AS week_start, COUNT(*) AS incidents_resolved,
         AVG((epoch_us(resolved_at) - epoch_us(opened_at)) / 3600000000.0) AS mttr_hours
  FROM cur GROUP BY 1, 2
)
SELECT COALESCE(d.service, i.service) AS service, COALESCE(d.week_start, i.week_start) AS week_start,
       COALESCE(d.deployments, 0) AS deployments, d.median_lead_hours, d.change_failure_rate,
       COALESCE(i.incidents_resolved, 0) AS incidents_resolved, i.mttr_hours
FROM d FULL JOIN i ON d.service = i.service AND d.week_start = i.week_start

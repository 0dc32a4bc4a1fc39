SELECT service, CAST(date_trunc('week', deployed_at) AS DATE) AS week_start, COUNT(*) AS deployments,
       MEDIAN((epoch_us(deployed_at) - epoch_us(committed_at)) / 3600000000.0) AS median_lead_hours,
       CAST(COUNT(*) FILTER (WHERE failed) AS DOUBLE) / NULLIF(COUNT(failed), 0) AS failed_share
FROM deployments
GROUP BY 1, 2

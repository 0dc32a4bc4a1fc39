WITH cur AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY incident_id ORDER BY _loaded_at DESC) AS rn FROM incidents)
  WHERE rn = 1 AND resolved_at IS NOT NULL
), w AS (
  SELECT service, CAST(date_trunc('week', opened_at) AS DATE) AS week_start, COUNT(*) AS incidents,
         AVG((epoch_us(resolved_at) - epoch_us(opened_at)) / 3600000000.0) AS mttr_hours
  FROM cur GROUP BY 1, 2
)
SELECT *, COALESCE(mttr_hours > LAG(mttr_hours, 1) OVER (PARTITION BY service ORDER BY week_start)
                   AND LAG(mttr_hours, 1) OVER (PARTITION BY service ORDER BY week_start)
                       > LAG(mttr_hours, 2) OVER (PARTITION BY service ORDER BY week_start), false) AS rising
FROM w

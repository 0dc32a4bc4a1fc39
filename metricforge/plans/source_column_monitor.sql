WITH profile AS (
  SELECT 'raw_customers' AS table_name, * FROM (UNPIVOT (
    SELECT CAST(_loaded_at AS DATE) AS load_date, CAST(COUNT(*) AS DOUBLE) AS "row count",
           AVG(CAST(COLUMNS(* EXCLUDE _loaded_at) IS NULL AS INTEGER)) FROM raw_customers GROUP BY 1
  ) ON COLUMNS(* EXCLUDE load_date) INTO NAME figure VALUE metric_value)
  UNION ALL
  SELECT 'raw_orders' AS table_name, * FROM (UNPIVOT (
    SELECT CAST(_loaded_at AS DATE) AS load_date, CAST(COUNT(*) AS DOUBLE) AS "row count",
           AVG(CAST(COLUMNS(* EXCLUDE _loaded_at) IS NULL AS INTEGER)) FROM raw_orders GROUP BY 1
  ) ON COLUMNS(* EXCLUDE load_date) INTO NAME figure VALUE metric_value)
  UNION ALL
  SELECT 'raw_payments' AS table_name, * FROM (UNPIVOT (
    SELECT CAST(_loaded_at AS DATE) AS load_date, CAST(COUNT(*) AS DOUBLE) AS "row count",
           AVG(CAST(COLUMNS(* EXCLUDE _loaded_at) IS NULL AS INTEGER)) FROM raw_payments GROUP BY 1
  ) ON COLUMNS(* EXCLUDE load_date) INTO NAME figure VALUE metric_value)
  UNION ALL
  SELECT 'git_commits' AS table_name, * FROM (UNPIVOT (
    SELECT CAST(_loaded_at AS DATE) AS load_date, CAST(COUNT(*) AS DOUBLE) AS "row count",
           AVG(CAST(COLUMNS(* EXCLUDE _loaded_at) IS NULL AS INTEGER)) FROM git_commits GROUP BY 1
  ) ON COLUMNS(* EXCLUDE load_date) INTO NAME figure VALUE metric_value)
  UNION ALL
  SELECT 'file_changes' AS table_name, * FROM (UNPIVOT (
    SELECT CAST(_loaded_at AS DATE) AS load_date, CAST(COUNT(*) AS DOUBLE) AS "row count",
           AVG(CAST(COLUMNS(* EXCLUDE _loaded_at) IS NULL AS INTEGER)) FROM file_changes GROUP BY 1
  ) ON COLUMNS(* EXCLUDE load_date) INTO NAME figure VALUE metric_value)
  UNION ALL
  SELECT 'pull_requests' AS table_name, * FROM (UNPIVOT (
    SELECT CAST(_loaded_at AS DATE) AS load_date, CAST(COUNT(*) AS DOUBLE) AS "row count",
           AVG(CAST(COLUMNS(* EXCLUDE _loaded_at) IS NULL AS INTEGER)) FROM pull_requests GROUP BY 1
  ) ON COLUMNS(* EXCLUDE load_date) INTO NAME figure VALUE metric_value)
  UNION ALL
  SELECT 'deployments' AS table_name, * FROM (UNPIVOT (
    SELECT CAST(_loaded_at AS DATE) AS load_date, CAST(COUNT(*) AS DOUBLE) AS "row count",
           AVG(CAST(COLUMNS(* EXCLUDE _loaded_at) IS NULL AS INTEGER)) FROM deployments GROUP BY 1
  ) ON COLUMNS(* EXCLUDE load_date) INTO NAME figure VALUE metric_value)
  UNION ALL
  SELECT 'incidents' AS table_name, * FROM (UNPIVOT (
    SELECT CAST(_loaded_at AS DATE) AS load_date, CAST(COUNT(*) AS DOUBLE) AS "row count",
           AVG(CAST(COLUMNS(* EXCLUDE _loaded_at) IS NULL AS INTEGER)) FROM incidents GROUP BY 1
  ) ON COLUMNS(* EXCLUDE load_date) INTO NAME figure VALUE metric_value)
  UNION ALL
  SELECT 'daily_metrics' AS table_name, * FROM (UNPIVOT (
    SELECT CAST(_loaded_at AS DATE) AS load_date, CAST(COUNT(*) AS DOUBLE) AS "row count",
           AVG(CAST(COLUMNS(* EXCLUDE _loaded_at) IS NULL AS INTEGER)) FROM daily_metrics GROUP BY 1
  ) ON COLUMNS(* EXCLUDE load_date) INTO NAME figure VALUE metric_value)
), past AS (
  SELECT p.table_name, p.figure, p.load_date, p.metric_value, COUNT(h.metric_value) AS days, MIN(h.metric_value) AS low, MAX(h.metric_value) AS high,
         AVG(h.metric_value) AS mean, STDDEV_SAMP(h.metric_value) AS deviation
  FROM profile p LEFT JOIN profile h
    ON h.table_name = p.table_name AND h.figure = p.figure AND h.load_date BETWEEN p.load_date - 28 AND p.load_date - 1
  GROUP BY ALL
), scored AS (
  SELECT *, CASE WHEN low = high THEN low ELSE mean END AS mean_val,
         CASE WHEN days > 1 THEN CASE WHEN low = high THEN 0 ELSE deviation END END AS stddev_val
  FROM past
)
SELECT table_name, CASE WHEN figure = 'row count' THEN 'row_count' ELSE 'null_share' END AS metric_name,
       NULLIF(figure, 'row count') AS column_name, load_date, metric_value, mean_val, stddev_val,
       CASE WHEN stddev_val <> 0 THEN (metric_value - mean_val) / stddev_val END AS z_score,
       COALESCE(CASE WHEN stddev_val = 0 THEN metric_value <> mean_val ELSE ABS(metric_value - mean_val) / stddev_val > 3.000000001 END, FALSE) AS is_anomaly
FROM scored

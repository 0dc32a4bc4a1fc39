SELECT team_id, service, AVG(v) AS mean_val,
       CASE WHEN COUNT(v) >= 2 AND MIN(v) = MAX(v) THEN 0.0 ELSE STDDEV_SAMP(v) END AS stddev_val, MIN(v) AS min_val, MAX(v) AS max_val
FROM (SELECT *, CASE WHEN NOT isnan(build_minutes) THEN build_minutes END AS v FROM daily_metrics WHERE metric_date >= DATE '2024-06-02')
GROUP BY ALL

WITH cur AS (
  SELECT DISTINCT ON (pull_request_id) * FROM pull_requests ORDER BY pull_request_id, _loaded_at DESC),
pr AS (
  SELECT pull_request_id, author_id, opened_at,
         CASE WHEN state = 'open' THEN NULL ELSE COALESCE(merged_at, closed_at) END AS ended_at
  FROM cur WHERE state = 'open' OR COALESCE(merged_at, closed_at) IS NOT NULL),
team AS (
  SELECT DISTINCT ON (pull_request_id) pr.*, m.team_id
  FROM pr JOIN team_members m ON m.developer_id = pr.author_id AND m.start_date <= CAST(opened_at AS DATE)
  ORDER BY pull_request_id, m.start_date DESC, m.team_id DESC),
days AS (
  SELECT CAST(d AS DATE) AS backlog_date, CAST(d AS TIMESTAMP) + INTERVAL 1 DAY AS t
  FROM generate_series(DATE '2023-07-01', DATE '2024-06-30', INTERVAL 1 DAY) AS s(d))
SELECT team_id, backlog_date, COUNT(*) AS open_prs,
       AVG((epoch_us(t) - epoch_us(opened_at)) / 3600000000.0) AS mean_age_hours,
       COUNT(*) FILTER (WHERE epoch_us(t) - epoch_us(opened_at) > 48 * 3600000000) AS beyond_sla
FROM days JOIN team ON epoch_us(opened_at) < epoch_us(t) AND (ended_at IS NULL OR epoch_us(ended_at) >= epoch_us(t))
GROUP BY ALL

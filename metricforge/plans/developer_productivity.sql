WITH c AS (
  SELECT DISTINCT commit_id, author_id, is_merge_commit, committed_at,
         CAST(date_trunc('week', committed_at) AS DATE) AS week_start, CAST(committed_at AS DATE) AS d
  FROM git_commits WHERE author_id IS NOT NULL
), s AS (
  SELECT commit_id, CASE WHEN arg > 0 THEN round(log2(arg), 2) END AS score FROM (
    SELECT commit_id, CAST(lines_added + lines_deleted AS DOUBLE)
             * CASE WHEN file_type = 'test' THEN 1.5 WHEN file_type = 'config' THEN 0.7 ELSE 1.0 END
             * CASE WHEN contains(file_path, 'src/main/') THEN 2.0 ELSE 1.0 END + 1.0 AS arg
    FROM (SELECT DISTINCT * FROM file_changes))
), work AS (
  SELECT author_id AS developer_id, week_start, COUNT(*) AS commits, COUNT(DISTINCT d) AS active_days,
         COUNT(*) FILTER (WHERE is_merge_commit IS NOT TRUE) AS plain
  FROM c GROUP BY author_id, week_start
), impact AS (
  SELECT c.author_id AS developer_id, c.week_start, SUM(s.score) AS impact, AVG(s.score) AS complexity
  FROM c JOIN s ON c.commit_id = s.commit_id GROUP BY c.author_id, c.week_start
), pr AS (
  SELECT author_id AS developer_id, CAST(date_trunc('week', merged_at) AS DATE) AS week_start, COUNT(*) AS merged_prs
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY pull_request_id ORDER BY _loaded_at DESC) AS rn FROM pull_requests)
  WHERE rn = 1 AND state = 'merged' AND merged_at IS NOT NULL
  GROUP BY 1, 2
), k AS (
  SELECT COALESCE(w.developer_id, p.developer_id) AS developer_id, COALESCE(w.week_start, p.week_start) AS week_start,
         w.commits, w.active_days, w.plain, p.merged_prs
  FROM work w FULL JOIN pr p ON w.developer_id = p.developer_id AND w.week_start = p.week_start
)
SELECT k.developer_id, k.week_start, COALESCE(k.commits, 0) AS commits,
       CAST(COALESCE(k.active_days, 0) AS INTEGER) AS active_days,
       CASE WHEN k.active_days > 0 THEN k.plain / k.active_days END AS velocity,
       COALESCE(k.merged_prs, 0) AS merged_prs, i.impact, i.complexity
FROM k LEFT JOIN impact i ON i.developer_id = k.developer_id AND i.week_start = k.week_start

WITH fc AS (SELECT DISTINCT * FROM file_changes WHERE file_path IS NOT NULL),
c AS (SELECT DISTINCT commit_id, CAST(date_trunc('week', committed_at) AS DATE) AS week_start FROM git_commits),
x AS (
  SELECT split_part(fc.file_path, '/', 1) AS top_directory, c.week_start, fc.lines_added, fc.lines_deleted,
         CAST(fc.lines_added + fc.lines_deleted AS DOUBLE)
           * CASE WHEN fc.file_type = 'test' THEN 1.5 WHEN fc.file_type = 'config' THEN 0.7 ELSE 1.0 END
           * CASE WHEN contains(fc.file_path, 'src/main/') THEN 2.0 ELSE 1.0 END + 1.0 AS arg
  FROM fc JOIN c ON fc.commit_id = c.commit_id
), y AS (SELECT *, CASE WHEN arg > 0 THEN round(log2(arg), 2) END AS score FROM x),
g AS (
  SELECT top_directory, week_start, COUNT(*) AS files_changed,
         COALESCE(SUM(lines_added) FILTER (WHERE lines_added >= 0), 0) AS lines_added,
         COALESCE(SUM(lines_deleted) FILTER (WHERE lines_deleted >= 0), 0) AS lines_deleted,
         AVG(score) AS avg_complexity,
         CAST(COUNT(*) FILTER (WHERE score > 6) AS DOUBLE) / NULLIF(COUNT(score), 0) AS debt_ratio
  FROM y GROUP BY top_directory, week_start
)
SELECT top_directory, week_start, files_changed, CAST(lines_added AS BIGINT) AS lines_added,
       CAST(lines_deleted AS BIGINT) AS lines_deleted,
       CAST(lines_deleted AS DOUBLE) / NULLIF(lines_added + lines_deleted, 0) AS churn_rate,
       avg_complexity, debt_ratio
FROM g

WITH r AS (
  SELECT 'unique_git_commits_commit_id' AS test_name, 'git_commits' AS table_name, 'commit_id' AS column_name,
         (SELECT COUNT(*) FROM (SELECT commit_id FROM git_commits WHERE commit_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
  UNION ALL SELECT 'not_null_git_commits_commit_id', 'git_commits', 'commit_id',
         (SELECT COUNT(*) FROM git_commits WHERE commit_id IS NULL)
  UNION ALL SELECT 'unique_pull_requests_pull_request_id', 'pull_requests', 'pull_request_id',
         (SELECT COUNT(*) FROM (SELECT pull_request_id FROM pull_requests WHERE pull_request_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'not_null_pull_requests_pull_request_id', 'pull_requests', 'pull_request_id',
         (SELECT COUNT(*) FROM pull_requests WHERE pull_request_id IS NULL)
  UNION ALL SELECT 'not_null_file_changes_file_path', 'file_changes', 'file_path',
         (SELECT COUNT(*) FROM file_changes WHERE file_path IS NULL)
  UNION ALL SELECT 'range_file_changes_lines_added', 'file_changes', 'lines_added',
         (SELECT COUNT(*) FROM file_changes WHERE lines_added < 0)
  UNION ALL SELECT 'range_file_changes_lines_deleted', 'file_changes', 'lines_deleted',
         (SELECT COUNT(*) FROM file_changes WHERE lines_deleted < 0)
)
SELECT test_name, table_name, column_name, CAST(failures AS BIGINT) AS failures, 'error' AS severity,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status
FROM r

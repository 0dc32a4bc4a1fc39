WITH r AS (
  SELECT sha256(lower(trim(developer_email))) AS h, MIN(developer_id) AS developer_id
  FROM team_members WHERE developer_email IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT developer_id) = 1),
c AS (SELECT DISTINCT ON (commit_id) *, sha256(lower(trim(author_email))) AS h FROM git_commits)
SELECT c.commit_id, COALESCE(c.author_id, r.developer_id) AS developer_id,
       CASE WHEN c.author_id IS NOT NULL THEN 'id' WHEN r.developer_id IS NOT NULL THEN 'email' END AS matched_by,
       c.h AS author_email_sha256, c.is_merge_commit, c.committed_at, c.message
FROM c LEFT JOIN r ON r.h = c.h

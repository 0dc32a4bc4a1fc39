WITH roster AS (
  SELECT developer_id, start_date, team_id, is_active, sha256(lower(trim(developer_email))) AS email FROM team_members
), known AS (
  SELECT email, MIN(developer_id) AS developer_id FROM roster WHERE email IS NOT NULL GROUP BY email HAVING COUNT(DISTINCT developer_id) = 1
), c AS (
  SELECT g.commit_id, COALESCE(author_id, k.developer_id) AS developer_id
  FROM (SELECT DISTINCT commit_id, author_id, author_email FROM git_commits) g
  LEFT JOIN known k ON k.email = sha256(lower(trim(g.author_email)))
), touched AS (
  SELECT DISTINCT commit_id, array_to_string(parts[1:i], '/') AS folder
  FROM (SELECT commit_id, parts, unnest(range(1, len(parts))) AS i
        FROM (SELECT commit_id, string_split(file_path, '/') AS parts FROM file_changes WHERE file_path IS NOT NULL))
), n AS (
  SELECT folder, developer_id, COUNT(*) AS n FROM touched JOIN c USING (commit_id) WHERE developer_id IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, SUM(n) OVER (PARTITION BY folder) AS total, ROW_NUMBER() OVER w AS place, SUM(n) OVER w AS so_far
  FROM n WINDOW w AS (PARTITION BY folder ORDER BY n DESC, developer_id ROWS UNBOUNDED PRECEDING)
), latest AS (
  SELECT developer_id, is_active FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY developer_id ORDER BY start_date DESC, team_id DESC) AS rn FROM roster)
  WHERE rn = 1
)
SELECT folder, CAST(MAX(total) AS BIGINT) AS commits, COUNT(*) AS developers, MAX(n) / MAX(total) AS top_share,
       MIN(place) FILTER (WHERE 2 * so_far > total) AS bus_factor,
       COALESCE(SUM(n) FILTER (WHERE is_active), 0) / MAX(total) AS active_share
FROM ranked LEFT JOIN latest USING (developer_id) GROUP BY folder

WITH r AS (SELECT DISTINCT * FROM team_members),
l AS (
  SELECT *, LAG(struct_pack(team_id, team_name, developer_name, developer_email, is_active))
              OVER (PARTITION BY developer_id ORDER BY start_date, team_id) AS prev
  FROM r
), o AS (
  SELECT * FROM l
  WHERE prev IS NULL
     OR prev IS DISTINCT FROM struct_pack(team_id, team_name, developer_name, developer_email, is_active)
)
SELECT developer_id, team_id, team_name, developer_name, developer_email, is_active,
       start_date AS valid_from,
       LEAD(start_date) OVER (PARTITION BY developer_id ORDER BY start_date, team_id) AS valid_to,
       LEAD(start_date) OVER (PARTITION BY developer_id ORDER BY start_date, team_id) IS NULL AS is_current
FROM o

SELECT team_id, team_name, developer_id, developer_name, sha256(lower(trim(developer_email))) AS developer_email_sha256,
       start_date, is_active
FROM team_members

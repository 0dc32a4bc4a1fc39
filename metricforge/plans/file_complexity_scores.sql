WITH x AS (
  SELECT commit_id, file_path, file_type, lines_added + lines_deleted AS changes,
         CAST(lines_added + lines_deleted AS DOUBLE)
           * CASE WHEN file_type = 'test' THEN 1.5 WHEN file_type = 'config' THEN 0.7 ELSE 1.0 END
           * CASE WHEN contains(file_path, 'src/main/') THEN 2.0 ELSE 1.0 END + 1.0 AS arg
  FROM file_changes
)
SELECT commit_id, file_path, file_type, changes, CASE WHEN arg > 0 THEN round(log2(arg), 2) END AS complexity_score
FROM x

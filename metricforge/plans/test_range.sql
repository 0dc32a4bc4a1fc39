SELECT *, 'lines_added' AS failing_column FROM file_changes WHERE lines_added < 0
UNION ALL
SELECT *, 'lines_deleted' AS failing_column FROM file_changes WHERE lines_deleted < 0

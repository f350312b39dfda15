SELECT 'archive_dates' AS table_name, file_id, count(*) AS rows_before, count(*) AS rows_after FROM archive_dates GROUP BY file_id
UNION ALL SELECT 'archive_points', file_id, count(*), count(*) FROM archive_points GROUP BY file_id
UNION ALL SELECT 'archive_temperature', file_id, count(*), count(*) FROM archive_temperature GROUP BY file_id

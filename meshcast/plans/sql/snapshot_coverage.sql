WITH ids AS (SELECT file_id FROM archive_dates UNION SELECT file_id FROM archive_points UNION SELECT file_id FROM archive_temperature)
SELECT i.file_id,
  (SELECT count(*) FROM archive_dates d WHERE d.file_id = i.file_id) AS n_dates,
  (SELECT min(valid_date) FROM archive_dates d WHERE d.file_id = i.file_id) AS first_date,
  (SELECT max(valid_date) FROM archive_dates d WHERE d.file_id = i.file_id) AS last_date,
  (SELECT count(*) FROM archive_points p WHERE p.file_id = i.file_id) AS n_points,
  (SELECT count(*) FROM archive_temperature t WHERE t.file_id = i.file_id) AS n_facts,
  (SELECT count(*) FROM archive_temperature t WHERE t.file_id = i.file_id AND t.min_temp IS NULL) AS n_min_null,
  (SELECT count(*) FROM archive_temperature t WHERE t.file_id = i.file_id AND t.max_temp IS NULL) AS n_max_null
FROM ids i

WITH ids AS (SELECT file_id FROM archive_dates UNION SELECT file_id FROM archive_points UNION SELECT file_id FROM archive_temperature),
rules AS (SELECT * FROM (VALUES ('dates_id_repeat'), ('dates_value_repeat'), ('dates_bad_date'), ('points_id_repeat'),
  ('points_coord_repeat'), ('temperature_key_repeat'), ('temperature_date_orphan'), ('temperature_point_orphan'),
  ('temperature_null_key')) r(rule)),
c AS (
  SELECT file_id, 'dates_id_repeat' AS rule, count(*) AS v FROM archive_dates d
   WHERE (SELECT count(*) FROM archive_dates e WHERE e.file_id = d.file_id AND e.date_id = d.date_id) > 1 GROUP BY 1
  UNION ALL SELECT file_id, 'dates_value_repeat', count(*) FROM archive_dates d
   WHERE (SELECT count(*) FROM archive_dates e WHERE e.file_id = d.file_id AND e.valid_date = d.valid_date) > 1 GROUP BY 1
  UNION ALL SELECT file_id, 'dates_bad_date', count(*) FROM archive_dates
   WHERE NOT coalesce(regexp_full_match(valid_date, '[0-9]{8}') AND strftime(try_strptime(valid_date, '%Y%m%d'), '%Y%m%d') = valid_date, false) GROUP BY 1
  UNION ALL SELECT file_id, 'points_id_repeat', count(*) FROM archive_points p
   WHERE (SELECT count(*) FROM archive_points q WHERE q.file_id = p.file_id AND q.point_id = p.point_id) > 1 GROUP BY 1
  UNION ALL SELECT file_id, 'points_coord_repeat', count(*) FROM archive_points p
   WHERE (SELECT count(*) FROM archive_points q WHERE q.file_id = p.file_id AND q.lon = p.lon AND q.lat = p.lat) > 1 GROUP BY 1
  UNION ALL SELECT file_id, 'temperature_key_repeat', count(*) FROM (
     SELECT file_id, count(*) OVER (PARTITION BY file_id, date_id, point_id) AS n FROM archive_temperature) WHERE n > 1 GROUP BY 1
  UNION ALL SELECT file_id, 'temperature_date_orphan', count(*) FROM archive_temperature t
   WHERE NOT EXISTS (SELECT 1 FROM archive_dates d WHERE d.file_id = t.file_id AND d.date_id = t.date_id) GROUP BY 1
  UNION ALL SELECT file_id, 'temperature_point_orphan', count(*) FROM archive_temperature t
   WHERE NOT EXISTS (SELECT 1 FROM archive_points p WHERE p.file_id = t.file_id AND p.point_id = t.point_id) GROUP BY 1
  UNION ALL SELECT file_id, 'temperature_null_key', count(*) FROM archive_temperature
   WHERE date_id IS NULL OR point_id IS NULL GROUP BY 1)
SELECT i.file_id, r.rule, coalesce(c.v, 0) AS violations FROM ids i CROSS JOIN rules r LEFT JOIN c ON c.file_id = i.file_id AND c.rule = r.rule

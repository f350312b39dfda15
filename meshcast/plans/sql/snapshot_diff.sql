WITH ids AS (SELECT file_id, row_number() OVER (ORDER BY file_id) AS k FROM (
  SELECT file_id FROM archive_dates UNION SELECT file_id FROM archive_points UNION SELECT file_id FROM archive_temperature)),
ab AS (SELECT (SELECT file_id FROM ids WHERE k = 1) AS a, coalesce((SELECT file_id FROM ids WHERE k = 2), (SELECT file_id FROM ids WHERE k = 1)) AS b),
fa AS (SELECT d.valid_date, t.point_id, t.min_temp, t.max_temp FROM archive_temperature t JOIN archive_dates d
       ON d.file_id = t.file_id AND d.date_id = t.date_id WHERE t.file_id = (SELECT a FROM ab)),
fb AS (SELECT d.valid_date, t.point_id, t.min_temp, t.max_temp FROM archive_temperature t JOIN archive_dates d
       ON d.file_id = t.file_id AND d.date_id = t.date_id WHERE t.file_id = (SELECT b FROM ab))
SELECT coalesce(fa.valid_date, fb.valid_date) AS valid_date, coalesce(fa.point_id, fb.point_id) AS point_id,
  CASE WHEN fa.point_id IS NULL THEN 'added' WHEN fb.point_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
  fa.min_temp AS old_min, fa.max_temp AS old_max, fb.min_temp AS new_min, fb.max_temp AS new_max
FROM fa FULL JOIN fb ON fa.valid_date = fb.valid_date AND fa.point_id = fb.point_id
WHERE fa.point_id IS NULL OR fb.point_id IS NULL
   OR fa.min_temp IS DISTINCT FROM fb.min_temp OR fa.max_temp IS DISTINCT FROM fb.max_temp

WITH records AS (
  SELECT t.file_id, d.valid_date AS at_date, t.point_id, t.min_temp, t.max_temp
  FROM archive_temperature t LEFT JOIN archive_dates d ON d.file_id = t.file_id AND d.date_id = t.date_id),
dated AS (SELECT * FROM records WHERE at_date IS NOT NULL),
firsts AS (
  SELECT file_id, at_date, point_id, min_temp, max_temp FROM (
    SELECT *, row_number() OVER (PARTITION BY at_date, point_id ORDER BY file_id) AS k FROM dated) WHERE k = 1)

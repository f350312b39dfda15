-- Shared prelude: deduplicated lake rows of the archived copies, and the merged points.
WITH records AS (
  SELECT t.file_id, d.valid_date AS at_date, t.point_id, t.min_temp, t.max_temp
  FROM archive_temperature t LEFT JOIN archive_dates d ON d.file_id = t.file_id AND d.date_id = t.date_id),
typed AS (
  SELECT file_id, CAST(try_strptime(at_date, '%Y%m%d') AS DATE) AS d, point_id, min_temp, max_temp FROM records
  WHERE regexp_full_match(at_date, '[0-9]{8}') AND strftime(try_strptime(at_date, '%Y%m%d'), '%Y%m%d') = at_date),
lake AS (
  SELECT d AS at_date, CAST(point_id AS INTEGER) AS point_id, min_temp, max_temp,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
  FROM (SELECT *, row_number() OVER (PARTITION BY d, point_id ORDER BY file_id) AS k FROM typed) WHERE k = 1),
merged_points AS (SELECT DISTINCT CAST(point_id AS INTEGER) AS point_id, lon, lat FROM archive_points)

-- uses: _landing_cells
, records AS (
  SELECT t.file_id, d.valid_date AS at_date, t.point_id, t.min_temp, t.max_temp
  FROM archive_temperature t LEFT JOIN archive_dates d ON d.file_id = t.file_id AND d.date_id = t.date_id),
typed AS (
  SELECT file_id, CAST(try_strptime(at_date, '%Y%m%d') AS DATE) AS d, point_id, min_temp, max_temp FROM records
  WHERE regexp_full_match(at_date, '[0-9]{8}') AND strftime(try_strptime(at_date, '%Y%m%d'), '%Y%m%d') = at_date),
lake AS (SELECT d AS at_date, point_id, min_temp, max_temp
         FROM (SELECT *, row_number() OVER (PARTITION BY d, point_id ORDER BY file_id) AS k FROM typed) WHERE k = 1),
merged_points AS (SELECT DISTINCT point_id, lon, lat FROM archive_points),
fp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lon, lat ORDER BY run, basetime, validtime, element, pos) AS k FROM cells) WHERE k = 1),
np AS (SELECT lon, lat, (SELECT coalesce(max(point_id), 0) FROM (SELECT point_id FROM merged_points UNION ALL SELECT point_id FROM lake)) + row_number() OVER (ORDER BY run, basetime, validtime, element, pos) AS point_id
       FROM fp f WHERE NOT EXISTS (SELECT 1 FROM merged_points m WHERE m.lon = f.lon AND m.lat = f.lat)),
allp AS (SELECT point_id, lon, lat FROM merged_points UNION ALL SELECT point_id, lon, lat FROM np),
b AS (SELECT CAST(strptime(s.valid_date, '%Y%m%d') AS DATE) AS at_date, p.point_id, s.min_temp, s.max_temp, s.min_temp_stamp, s.max_temp_stamp
      FROM state s JOIN allp p USING (lon, lat)),
fin AS (
  SELECT coalesce(l.at_date, b.at_date) AS at_date, coalesce(l.point_id, b.point_id) AS point_id,
         CASE WHEN b.min_temp_stamp IS NOT NULL THEN b.min_temp ELSE l.min_temp END AS min_temp,
         CASE WHEN b.max_temp_stamp IS NOT NULL THEN b.max_temp ELSE l.max_temp END AS max_temp
  FROM lake l FULL JOIN b ON l.at_date = b.at_date AND l.point_id = b.point_id)
SELECT at_date, CAST(point_id AS INTEGER) AS point_id, min_temp, max_temp, CAST(year(at_date) AS INTEGER) AS year,
       CAST(month(at_date) AS INTEGER) AS month, CAST(day(at_date) AS INTEGER) AS day
FROM fin

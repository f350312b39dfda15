-- uses: _landing_cells
, records AS (
  SELECT t.file_id, d.valid_date AS at_date, t.point_id, t.min_temp, t.max_temp
  FROM archive_temperature t LEFT JOIN archive_dates d ON d.file_id = t.file_id AND d.date_id = t.date_id),
typed AS (
  SELECT file_id, at_date, point_id, min_temp, max_temp FROM records
  WHERE regexp_full_match(at_date, '[0-9]{8}') AND strftime(try_strptime(at_date, '%Y%m%d'), '%Y%m%d') = at_date),
lake AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY at_date, point_id ORDER BY file_id) AS k FROM typed) WHERE k = 1),
merged_points AS (SELECT DISTINCT point_id, lon, lat FROM archive_points),
lake_side AS (SELECT l.at_date AS valid_date, p.lon, p.lat, l.min_temp AS lake_min, l.max_temp AS lake_max
              FROM lake l JOIN merged_points p USING (point_id))
SELECT l.valid_date, l.lon, l.lat, l.lake_min, l.lake_max, s.min_temp AS landing_min, s.max_temp AS landing_max
FROM lake_side l JOIN state s ON s.valid_date = l.valid_date AND s.lon = l.lon AND s.lat = l.lat
WHERE l.lake_min IS DISTINCT FROM s.min_temp OR l.lake_max IS DISTINCT FROM s.max_temp

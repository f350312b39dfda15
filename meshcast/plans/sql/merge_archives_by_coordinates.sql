WITH firsts AS (
  SELECT lon, lat, min({'f': file_id, 'p': point_id}) AS first FROM archive_points GROUP BY lon, lat),
lowest AS (SELECT min(file_id) AS f FROM archive_points),
greatest AS (SELECT coalesce(max(first.p), 0) AS top FROM firsts, lowest WHERE first.f = f),
pairs AS (
  SELECT lon, lat, first.p AS new_id FROM firsts, lowest WHERE first.f = f
  UNION ALL
  SELECT lon, lat, top + row_number() OVER (ORDER BY first.f, first.p, lon, lat) FROM firsts, lowest, greatest WHERE first.f <> f),
facts AS (
  SELECT CAST(try_strptime(d.valid_date, '%Y%m%d') AS DATE) AS at_date, n.new_id, n.lon, n.lat, t.*
  FROM archive_temperature t
  JOIN archive_dates d ON d.file_id = t.file_id AND d.date_id = t.date_id
  JOIN archive_points p ON p.file_id = t.file_id AND p.point_id = t.point_id
  JOIN pairs n ON n.lon = p.lon AND n.lat = p.lat
  WHERE strftime(try_strptime(d.valid_date, '%Y%m%d'), '%Y%m%d') = d.valid_date)
SELECT at_date, new_id AS point_id, lon, lat, min_temp, max_temp
FROM (SELECT *, row_number() OVER (PARTITION BY at_date, new_id ORDER BY file_id, point_id, date_id) AS k FROM facts) WHERE k = 1

-- uses: _lake
, canon AS (
  WITH RECURSIVE e AS (
    SELECT a.lon AS lon_a, a.lat AS lat_a, b.lon AS lon_b, b.lat AS lat_b FROM merged_points a JOIN merged_points b
    ON abs(a.lon - b.lon) <= 1e-5 AND abs(a.lat - b.lat) <= 1e-5 AND a.point_id <> b.point_id),
  reach(point_id, lon, lat) AS (
    SELECT point_id, lon, lat FROM merged_points
    UNION SELECT r.point_id, e.lon_b, e.lat_b FROM reach r JOIN e ON e.lon_a = r.lon AND e.lat_a = r.lat)
  SELECT r.point_id, min({'id': p.point_id, 'lon': p.lon, 'lat': p.lat}) AS kept
  FROM reach r JOIN merged_points p USING (lon, lat) GROUP BY r.point_id),
moved AS (
  SELECT l.*, coalesce(c.kept.id, l.point_id) AS new_id, c.kept.lon AS lon, c.kept.lat AS lat
  FROM lake l LEFT JOIN canon c USING (point_id))
SELECT at_date, new_id AS point_id, lon, lat, min_temp, max_temp, n_merged
FROM (SELECT *, row_number() OVER w AS k, count(*) OVER (PARTITION BY at_date, new_id) AS n_merged
      FROM moved WINDOW w AS (PARTITION BY at_date, new_id ORDER BY point_id)) WHERE k = 1

WITH RECURSIVE n AS (SELECT DISTINCT lon, lat FROM archive_points),
e AS (SELECT a.lon AS lon_a, a.lat AS lat_a, b.lon AS lon_b, b.lat AS lat_b FROM n a JOIN n b
      ON abs(a.lon - b.lon) <= 1e-5 AND abs(a.lat - b.lat) <= 1e-5 AND NOT (a.lon = b.lon AND a.lat = b.lat)),
reach(lon, lat, rlon, rlat) AS (
  SELECT lon, lat, lon, lat FROM n
  UNION
  SELECT r.lon, r.lat, e.lon_b, e.lat_b FROM reach r JOIN e ON e.lon_a = r.rlon AND e.lat_a = r.rlat),
canon AS (SELECT lon, lat, arg_min(rlon, (rlon, rlat)) AS canon_lon, arg_min(rlat, (rlon, rlat)) AS canon_lat,
                 count(*) AS cluster_size FROM reach GROUP BY lon, lat)
SELECT * FROM canon

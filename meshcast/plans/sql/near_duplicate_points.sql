WITH n AS (SELECT DISTINCT lon, lat FROM archive_points)
SELECT a.lon AS lon_a, a.lat AS lat_a, b.lon AS lon_b, b.lat AS lat_b
FROM n a JOIN n b ON abs(a.lon - b.lon) <= 1e-5 AND abs(a.lat - b.lat) <= 1e-5
 AND (a.lon < b.lon OR (a.lon = b.lon AND a.lat < b.lat))

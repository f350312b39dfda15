WITH triples AS (SELECT point_id, lon, lat, count(DISTINCT file_id) AS copies FROM archive_points GROUP BY 1, 2, 3)
SELECT * FROM triples t
WHERE (SELECT count(*) FROM triples u WHERE u.point_id = t.point_id) > 1
   OR (SELECT count(*) FROM triples u WHERE u.lon = t.lon AND u.lat = t.lat) > 1

-- uses: _lake
SELECT l.at_date, l.point_id, p.lon, p.lat, l.min_temp, l.max_temp
FROM lake l JOIN (SELECT DISTINCT point_id, lon, lat FROM archive_points) p ON p.point_id = l.point_id
WHERE p.lon BETWEEN 135 AND 140 AND p.lat BETWEEN 34 AND 37

-- uses: _landing_cells
, stored AS (SELECT point_id, lon, lat FROM archive_points WHERE file_id = (SELECT max(file_id) FROM archive_points))
SELECT c.file_path, CAST(c.pos AS BIGINT) AS feature_pos, c.lon, c.lat, s.point_id
FROM cells c LEFT JOIN stored s ON s.lon = c.lon AND s.lat = c.lat

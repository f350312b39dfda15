-- uses: _landing_cells
, stored AS (SELECT point_id, lon, lat FROM archive_points WHERE file_id = (SELECT max(file_id) FROM archive_points)),
first_pts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lon, lat ORDER BY run, basetime, validtime, element, pos) AS k FROM cells) WHERE k = 1),
new_pts AS (SELECT f.* FROM first_pts f WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.lon = f.lon AND s.lat = f.lat))
SELECT point_id, lon, lat, false AS is_new FROM stored
UNION ALL
SELECT (SELECT max(point_id) FROM stored) + row_number() OVER (ORDER BY run, basetime, validtime, element, pos), lon, lat, true FROM new_pts

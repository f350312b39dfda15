-- uses: _landing_cells
SELECT s.valid_date, CAST(p.point_id AS INTEGER) AS point_id, s.lon, s.lat, s.min_temp, s.max_temp
FROM state s JOIN point_ids p USING (lon, lat)

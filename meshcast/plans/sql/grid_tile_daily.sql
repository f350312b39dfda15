-- uses: _lake
SELECT l.at_date, CAST(floor(p.lon) AS INTEGER) AS tile_lon, CAST(floor(p.lat) AS INTEGER) AS tile_lat,
       count(*) AS n_points, avg(l.min_temp) AS mean_min, avg(l.max_temp) AS mean_max
FROM lake l JOIN merged_points p USING (point_id) GROUP BY 1, 2, 3

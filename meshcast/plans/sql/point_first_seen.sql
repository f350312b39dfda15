-- uses: _landing_cells
SELECT c.lon, c.lat, CAST(p.point_id AS INTEGER) AS point_id, c.run AS first_run,
       c.file_name AS first_file_name, n.n_files
FROM (SELECT *, row_number() OVER (PARTITION BY lon, lat ORDER BY run, basetime, validtime, element, pos) AS k
      FROM cells) c
JOIN point_ids p USING (lon, lat)
JOIN (SELECT lon, lat, count(DISTINCT file_path) AS n_files FROM cells GROUP BY lon, lat) n USING (lon, lat)
WHERE c.k = 1

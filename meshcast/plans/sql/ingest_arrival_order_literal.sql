-- uses: _landing_cells
, last_listed AS (
  SELECT *, row_number() OVER (PARTITION BY valid_date, lon, lat, measure
                               ORDER BY run DESC, basetime DESC, validtime DESC, pos DESC) AS rn
  FROM cells),
literal AS (
  SELECT valid_date, lon, lat,
         max(value) FILTER (WHERE measure = 'min_temp') AS min_temp,
         max(value) FILTER (WHERE measure = 'max_temp') AS max_temp
  FROM last_listed WHERE rn = 1 GROUP BY valid_date, lon, lat)
SELECT l.valid_date, CAST(p.point_id AS INTEGER) AS point_id, l.lon, l.lat, l.min_temp, l.max_temp
FROM literal l JOIN point_ids p USING (lon, lat)

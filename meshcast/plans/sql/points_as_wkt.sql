SELECT point_id,
  'POINT (' || rtrim(rtrim(printf('%.15f', lon), '0'), '.') || ' ' || rtrim(rtrim(printf('%.15f', lat), '0'), '.') || ')' AS wkt
FROM (SELECT DISTINCT point_id, lon, lat FROM archive_points)

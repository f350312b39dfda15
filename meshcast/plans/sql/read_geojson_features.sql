SELECT file_path, CAST(pos AS BIGINT) AS feature_pos, f.geometry.type AS geometry_type,
       CAST(len(f.geometry.coordinates) AS INTEGER) AS n_coords,
       f.geometry.coordinates[1] AS lon, f.geometry.coordinates[2] AS lat, f.properties.value AS value_text
FROM (SELECT file_path, unnest(features) AS f, unnest(range(len(features))) AS pos
      FROM landing_files WHERE features IS NOT NULL)

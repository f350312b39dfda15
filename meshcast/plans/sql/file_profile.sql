-- uses: _landing_cells
SELECT f.file_path, CAST(f.n_features AS BIGINT) AS n_features, coalesce(p.n_points, 0) AS n_points,
       coalesce(p.n_null, 0) AS n_null_values, f.n_features - coalesce(p.n_points, 0) AS n_repeated
FROM files f LEFT JOIN (
  SELECT file_path, count(DISTINCT (lon, lat)) AS n_points, count(*) FILTER (WHERE value IS NULL) AS n_null
  FROM cells GROUP BY file_path) p USING (file_path)

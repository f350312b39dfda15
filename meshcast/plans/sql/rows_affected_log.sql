-- uses: _landing_cells
, first_date_files AS (
  SELECT file_path FROM (
    SELECT file_path, row_number() OVER (PARTITION BY valid_date ORDER BY run, basetime, validtime, element) AS k
    FROM files) WHERE k = 1),
first_point_files AS (
  SELECT file_path, count(*) AS n FROM (
    SELECT file_path, row_number() OVER (PARTITION BY lon, lat ORDER BY run, basetime, validtime, element, pos) AS k
    FROM cells) WHERE k = 1 GROUP BY file_path)
SELECT f.run, f.file_name, CASE WHEN d.file_path IS NULL THEN 0 ELSE 1 END AS dates_inserted,
       coalesce(p.n, 0) AS points_inserted, f.n_features AS facts_upserted
FROM files f LEFT JOIN first_date_files d USING (file_path) LEFT JOIN first_point_files p USING (file_path)

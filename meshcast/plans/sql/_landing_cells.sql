-- Shared prelude: checked landing files, accepted runs, and the cells of accepted files.
WITH lf AS (
  SELECT file_path, landed_at, features, doc_type, unparsed_body,
         regexp_extract(file_path, '[^/]*$') AS file_name,
         regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS run
  FROM landing_files),
counted AS (SELECT * FROM lf WHERE suffix(file_name, '.geojson')),
feat AS (
  SELECT file_path, unnest(features) AS f, unnest(range(len(features))) AS pos
  FROM counted WHERE features IS NOT NULL),
flags AS (
  SELECT file_path,
    count(*) FILTER (WHERE f.geometry IS NULL OR coalesce(f.geometry.type <> 'Point', true)
        OR f.geometry.coordinates IS NULL OR len(f.geometry.coordinates) <> 2
        OR f.geometry.coordinates[1] IS NULL OR f.geometry.coordinates[2] IS NULL) AS n_geo,
    count(*) FILTER (WHERE f.properties.value IS NOT NULL AND NOT coalesce(
        regexp_full_match(f.properties.value, '-?[0-9]+([.]0+)?')
        AND try_cast(regexp_replace(f.properties.value, '[.]0+$', '') AS INTEGER) IS NOT NULL, false)) AS n_val
  FROM feat GROUP BY file_path),
checks AS (
  SELECT c.file_path, c.run, c.file_name, c.landed_at, c.features,
    coalesce(len(c.features), 0) AS n_features,
    coalesce(regexp_full_match(c.file_name, '[0-9]{14}-[0-9]{14}-(min_temp_point|max_temp_point)[.]geojson')
      AND strftime(try_strptime(substr(c.file_name, 16, 8), '%Y%m%d'), '%Y%m%d') = substr(c.file_name, 16, 8), false) AS name_ok,
    coalesce(c.doc_type = 'FeatureCollection', false) AND c.unparsed_body IS NULL AS body_ok,
    coalesce(fl.n_geo, 0) AS n_geo, coalesce(fl.n_val, 0) AS n_val
  FROM counted c LEFT JOIN flags fl USING (file_path)),
runs AS (
  SELECT run, bool_and(name_ok AND body_ok AND n_geo = 0 AND n_val = 0) AS accepted
  FROM checks GROUP BY run),
files AS (
  SELECT c.file_path, c.run, c.file_name, c.landed_at, c.n_features,
         substr(c.file_name, 1, 14) AS basetime, substr(c.file_name, 16, 14) AS validtime,
         regexp_extract(c.file_name, '^[0-9]{14}-[0-9]{14}-(.*)[.]geojson$', 1) AS element,
         substr(c.file_name, 16, 8) AS valid_date, c.features
  FROM checks c JOIN runs r USING (run) WHERE r.accepted),
cells AS (
  SELECT file_path, run, file_name, basetime, validtime, element, valid_date, pos,
         regexp_replace(element, '_point$', '') AS measure,
         f.geometry.coordinates[1] AS lon, f.geometry.coordinates[2] AS lat,
         CAST(CAST(f.properties.value AS DOUBLE) AS INTEGER) AS value
  FROM (SELECT file_path, run, file_name, basetime, validtime, element, valid_date,
               unnest(features) AS f, unnest(range(len(features))) AS pos
        FROM files WHERE features IS NOT NULL)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY valid_date, lon, lat, measure
                               ORDER BY basetime DESC, validtime DESC, run DESC, pos DESC) AS rn
  FROM cells),
state AS (
  SELECT valid_date, lon, lat,
         max(value) FILTER (WHERE measure = 'min_temp') AS min_temp,
         max(value) FILTER (WHERE measure = 'max_temp') AS max_temp,
         max(basetime || validtime) FILTER (WHERE measure = 'min_temp') AS min_temp_stamp,
         max(basetime || validtime) FILTER (WHERE measure = 'max_temp') AS max_temp_stamp
  FROM ranked WHERE rn = 1 GROUP BY valid_date, lon, lat),
point_ids AS (
  SELECT lon, lat, row_number() OVER (ORDER BY run, basetime, validtime, element, pos) AS point_id
  FROM (SELECT *, row_number() OVER (PARTITION BY lon, lat ORDER BY run, basetime, validtime, element, pos) AS k
        FROM cells) WHERE k = 1),
date_ids AS (
  SELECT valid_date, row_number() OVER (ORDER BY run, basetime, validtime, element) AS date_id
  FROM (SELECT *, row_number() OVER (PARTITION BY valid_date ORDER BY run, basetime, validtime, element) AS k
        FROM files) WHERE k = 1)

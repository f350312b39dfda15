-- Shared prelude: landed .geojson files with the issue their names carry.
WITH lf AS (
  SELECT file_path, landed_at, regexp_extract(file_path, '[^/]*$') AS file_name,
         regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS run
  FROM landing_files),
m AS (
  SELECT *, regexp_full_match(file_name, '([0-9]{14})-([0-9]{14})-([A-Za-z0-9_]+?_point)[.]geojson') AS ok
  FROM lf WHERE suffix(file_name, '.geojson')),
scan AS (
  SELECT file_path, run, file_name,
    CASE WHEN ok THEN substr(file_name, 1, 14) END AS basetime,
    CASE WHEN ok THEN substr(file_name, 16, 14) END AS validtime,
    CASE WHEN ok THEN regexp_extract(file_name, '^[0-9]{14}-[0-9]{14}-(.*)[.]geojson$', 1) END AS element,
    CASE WHEN ok THEN regexp_replace(regexp_extract(file_name, '^[0-9]{14}-[0-9]{14}-(.*)[.]geojson$', 1), '_point$', '') END AS measure,
    CASE WHEN ok THEN substr(file_name, 16, 8) END AS valid_date,
    timezone('UTC', landed_at) AS landed_at
  FROM m)

WITH c AS (
  SELECT regexp_extract(file_path, '[^/]*$') AS file_name, file_path, landed_at,
         list_transform(coalesce(features, []), lambda x: {'t': x.geometry.type, 'c': x.geometry.coordinates, 'v': x.properties.value}) AS content
  FROM landing_files WHERE suffix(regexp_extract(file_path, '[^/]*$'), '.geojson') AND doc_type = 'FeatureCollection')
SELECT file_name, arg_min(file_path, (landed_at, file_path)) AS file_path, count(*) AS copies
FROM c GROUP BY file_name, content

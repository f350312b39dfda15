-- uses: _landing_cells
, wanted AS (
  SELECT basetime, validtime, element, min(fetched_at) AS first_fetched_at
  FROM (SELECT t.fetched_at, t.basetime, t.validtime, e.element
        FROM target_times t, (VALUES ('min_temp_point'), ('max_temp_point')) e(element)
        WHERE t.basetime IS NOT NULL AND t.validtime IS NOT NULL AND list_contains(t.elements, e.element))
  GROUP BY basetime, validtime, element)
SELECT w.basetime, w.validtime, w.element, w.basetime || '-' || w.validtime || '-' || w.element || '.geojson' AS file_name,
  'https://forecast.example/wdist/' || w.basetime || '/none/' || w.validtime || '/surf/' || w.element || '/data.geojson?id=' || w.element AS url,
  timezone('UTC', w.first_fetched_at) AS first_fetched_at
FROM wanted w
WHERE w.basetime || '-' || w.validtime || '-' || w.element || '.geojson' NOT IN (SELECT file_name FROM files)

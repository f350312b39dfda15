SELECT DISTINCT t.basetime, t.validtime, e.element,
  'https://forecast.example/wdist/' || t.basetime || '/none/' || t.validtime || '/surf/' || e.element || '/data.geojson?id=' || e.element AS url,
  t.basetime || '-' || t.validtime || '-' || e.element || '.geojson' AS file_name
FROM target_times t, (VALUES ('min_temp_point'), ('max_temp_point')) e(element)
WHERE t.basetime IS NOT NULL AND t.validtime IS NOT NULL AND list_contains(t.elements, e.element)

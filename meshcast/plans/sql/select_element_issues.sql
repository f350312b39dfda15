SELECT basetime, validtime, element, timezone('UTC', min(fetched_at)) AS first_fetched_at, count(DISTINCT fetched_at) AS fetches
FROM (SELECT t.fetched_at, t.basetime, t.validtime, e.element
      FROM target_times t, (VALUES ('min_temp_point'), ('max_temp_point')) e(element)
      WHERE t.basetime IS NOT NULL AND t.validtime IS NOT NULL AND list_contains(t.elements, e.element))
GROUP BY basetime, validtime, element

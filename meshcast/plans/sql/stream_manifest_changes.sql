SELECT basetime, validtime, element, timezone('UTC', min(fetched_at)) AS first_fetched_at
FROM (SELECT fetched_at, basetime, validtime, unnest(list_distinct(elements)) AS element FROM target_times
      WHERE basetime IS NOT NULL AND validtime IS NOT NULL)
WHERE element IS NOT NULL GROUP BY basetime, validtime, element

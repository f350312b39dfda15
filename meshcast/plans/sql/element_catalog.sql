SELECT element, count(DISTINCT (basetime, validtime)) AS n_issues, count(DISTINCT fetched_at) AS n_fetches,
       min(basetime) AS first_basetime, max(basetime) AS last_basetime
FROM (SELECT fetched_at, basetime, validtime, unnest(elements) AS element FROM target_times
      WHERE basetime IS NOT NULL AND validtime IS NOT NULL)
WHERE element IS NOT NULL GROUP BY element

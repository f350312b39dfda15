-- uses: _landing_cells
SELECT file_name, count(*) AS deliveries, count(DISTINCT content) AS distinct_contents,
       min(run) AS first_run, max(run) AS last_run
FROM (SELECT file_name, run,
             list_transform(coalesce(features, []), lambda x: {'t': x.geometry.type, 'c': x.geometry.coordinates, 'v': x.properties.value}) AS content
      FROM files)
GROUP BY file_name HAVING count(DISTINCT run) > 1

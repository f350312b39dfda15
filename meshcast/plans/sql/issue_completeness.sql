-- uses: _landing_cells
SELECT i.basetime, i.validtime, i.min_listed, i.max_listed,
       EXISTS (SELECT 1 FROM files f WHERE f.basetime = i.basetime AND f.validtime = i.validtime AND f.element = 'min_temp_point') AS min_landed,
       EXISTS (SELECT 1 FROM files f WHERE f.basetime = i.basetime AND f.validtime = i.validtime AND f.element = 'max_temp_point') AS max_landed
FROM (SELECT basetime, validtime,
             coalesce(bool_or(list_contains(elements, 'min_temp_point')), false) AS min_listed,
             coalesce(bool_or(list_contains(elements, 'max_temp_point')), false) AS max_listed
      FROM target_times WHERE basetime IS NOT NULL AND validtime IS NOT NULL GROUP BY basetime, validtime) i

-- uses: _landing_cells
, newest AS (SELECT valid_date, element, max(basetime) AS latest_basetime FROM files GROUP BY 1, 2),
pp AS (SELECT c.valid_date, c.element, c.lon, c.lat, max(CASE WHEN c.basetime = n.latest_basetime THEN 1 ELSE 0 END) AS in_latest
       FROM cells c JOIN newest n USING (valid_date, element) GROUP BY 1, 2, 3, 4)
SELECT n.valid_date, n.element, n.latest_basetime, coalesce(count(pp.lon), 0) AS n_points_any,
       coalesce(sum(pp.in_latest), 0) AS n_points_latest, coalesce(count(pp.lon), 0) - coalesce(sum(pp.in_latest), 0) AS n_missing
FROM newest n LEFT JOIN pp USING (valid_date, element) GROUP BY 1, 2, 3

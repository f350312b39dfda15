-- uses: _landing_cells
SELECT valid_date, count(*) AS n_points, min(min_temp) AS coldest, max(max_temp) AS warmest,
       count(*) FILTER (WHERE min_temp IS NULL) AS n_min_null, count(*) FILTER (WHERE max_temp IS NULL) AS n_max_null
FROM state GROUP BY valid_date

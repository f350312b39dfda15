-- uses: _landing_cells
SELECT a.run, coalesce(c.n_files, 0) AS n_files, a.n_other, coalesce(c.n_features, 0) AS n_features,
       coalesce(c.n_bad, 0) AS n_bad_files, coalesce(c.n_bad, 0) = 0 AS accepted,
       a.first_landed_at, a.last_landed_at
FROM (SELECT run, count(*) FILTER (WHERE NOT suffix(file_name, '.geojson')) AS n_other,
             timezone('UTC', min(landed_at)) AS first_landed_at, timezone('UTC', max(landed_at)) AS last_landed_at
      FROM lf GROUP BY run) a
LEFT JOIN (SELECT run, count(*) AS n_files, sum(n_features) AS n_features,
                  count(*) FILTER (WHERE NOT (name_ok AND body_ok AND n_geo = 0 AND n_val = 0)) AS n_bad
           FROM checks GROUP BY run) c USING (run)

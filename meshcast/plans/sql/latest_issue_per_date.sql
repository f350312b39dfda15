-- uses: _landing_cells
SELECT f.valid_date, f.element, m.latest_basetime, m.n_issues, timezone('UTC', max(f.landed_at)) AS latest_landed_at
FROM files f JOIN (
  SELECT valid_date, element, max(basetime) AS latest_basetime, count(DISTINCT basetime) AS n_issues
  FROM files GROUP BY valid_date, element) m
  ON f.valid_date = m.valid_date AND f.element = m.element AND f.basetime = m.latest_basetime
GROUP BY f.valid_date, f.element, m.latest_basetime, m.n_issues

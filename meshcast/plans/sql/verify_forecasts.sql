-- uses: _landing_cells
, iv AS (
  SELECT valid_date, lon, lat, measure, basetime, value FROM (
    SELECT *, row_number() OVER (PARTITION BY valid_date, lon, lat, measure, basetime
                                 ORDER BY validtime DESC, run DESC, pos DESC) AS k FROM cells) WHERE k = 1),
reports AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lon, lat, observed_on
                                              ORDER BY reported_at DESC, report_id DESC) AS k FROM observations)
  WHERE k = 1),
pairs AS (
  SELECT r.lon, r.lat, i.measure, i.value, CASE i.measure WHEN 'min_temp' THEN r.min_temp ELSE r.max_temp END AS seen,
         date_diff('day', try_strptime(substr(basetime, 1, 8), '%Y%m%d'), strptime(valid_date, '%Y%m%d')) AS lead_days
  FROM iv i JOIN reports r ON r.observed_on = i.valid_date AND abs(i.lon - r.lon) <= 0.01 AND abs(i.lat - r.lat) <= 0.01)
SELECT lon, lat, measure, CAST(lead_days AS INTEGER) AS lead_days, count(*) AS n_pairs,
       count(*) FILTER (WHERE value > seen) AS n_above, count(*) FILTER (WHERE value < seen) AS n_below,
       avg(abs(value - seen)) AS mean_abs_error, sqrt(avg((value - seen) * (value - seen))) AS rmse
FROM pairs WHERE value IS NOT NULL AND seen IS NOT NULL AND NOT isnan(seen) AND lead_days IS NOT NULL
GROUP BY ALL

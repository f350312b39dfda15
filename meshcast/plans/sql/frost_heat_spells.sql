-- uses: _landing_cells
, days AS (
  SELECT 'frost' AS kind, lon, lat, CAST(strptime(valid_date, '%Y%m%d') AS DATE) AS day, min_temp AS t FROM state WHERE min_temp < 0
  UNION ALL SELECT 'heat', lon, lat, CAST(strptime(valid_date, '%Y%m%d') AS DATE), max_temp FROM state WHERE max_temp >= 35),
starts AS (
  SELECT *, lag(day) OVER (PARTITION BY kind, lon, lat ORDER BY day) IS DISTINCT FROM day - 1 AS new FROM days),
numbered AS (SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY kind, lon, lat ORDER BY day) AS spell FROM starts)
SELECT kind, lon, lat, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS n_days,
       CASE kind WHEN 'frost' THEN min(t) ELSE max(t) END AS extreme
FROM numbered GROUP BY kind, lon, lat, spell

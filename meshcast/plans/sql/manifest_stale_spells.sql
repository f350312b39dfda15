WITH sig AS (
  SELECT f.fetched_at,
         coalesce((SELECT list(DISTINCT (t.basetime, t.validtime) ORDER BY (t.basetime, t.validtime))
                   FROM target_times t
                   WHERE t.fetched_at = f.fetched_at AND t.basetime IS NOT NULL AND t.validtime IS NOT NULL), []) AS s
  FROM (SELECT DISTINCT fetched_at FROM target_times) f),
marked AS (
  SELECT fetched_at, s, CASE WHEN lag(s) OVER (ORDER BY fetched_at) IS NOT DISTINCT FROM s THEN 0 ELSE 1 END AS brk
  FROM sig),
grouped AS (SELECT *, sum(brk) OVER (ORDER BY fetched_at) AS g FROM marked)
SELECT timezone('UTC', min(fetched_at)) AS start_at, timezone('UTC', max(fetched_at)) AS end_at, count(*) AS fetches, CAST(max(len(s)) AS BIGINT) AS n_entries
FROM grouped GROUP BY g

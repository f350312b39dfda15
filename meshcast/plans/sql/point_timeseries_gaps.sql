-- uses: _lake
, g AS (SELECT point_id, at_date, date_diff('day', lag(at_date) OVER (PARTITION BY point_id ORDER BY at_date), at_date) - 1 AS gap FROM lake)
SELECT point_id, min(at_date) AS first_date, max(at_date) AS last_date, count(*) AS n_days,
       CAST(date_diff('day', min(at_date), max(at_date)) + 1 - count(*) AS BIGINT) AS n_missing,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM g GROUP BY point_id

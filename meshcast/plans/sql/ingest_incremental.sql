-- uses: _landing_cells
, mx AS (SELECT max(file_id) AS f FROM (SELECT file_id FROM archive_dates UNION ALL SELECT file_id FROM archive_points
                                       UNION ALL SELECT file_id FROM archive_temperature)),
sd AS (SELECT date_id, valid_date FROM archive_dates WHERE file_id = (SELECT f FROM mx)),
sp AS (SELECT point_id, lon, lat FROM archive_points WHERE file_id = (SELECT f FROM mx)),
st AS (SELECT date_id, point_id, min_temp, max_temp FROM archive_temperature WHERE file_id = (SELECT f FROM mx)),
fd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY valid_date ORDER BY run, basetime, validtime, element) AS k FROM files) WHERE k = 1),
nd AS (SELECT valid_date, (SELECT coalesce(max(date_id), 0) FROM (SELECT date_id FROM sd UNION ALL SELECT date_id FROM st)) + row_number() OVER (ORDER BY run, basetime, validtime, element) AS date_id
       FROM fd WHERE valid_date NOT IN (SELECT valid_date FROM sd)),
alld AS (SELECT date_id, valid_date FROM sd UNION ALL SELECT date_id, valid_date FROM nd),
fp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lon, lat ORDER BY run, basetime, validtime, element, pos) AS k FROM cells) WHERE k = 1),
np AS (SELECT lon, lat, (SELECT coalesce(max(point_id), 0) FROM (SELECT point_id FROM sp UNION ALL SELECT point_id FROM st)) + row_number() OVER (ORDER BY run, basetime, validtime, element, pos) AS point_id
       FROM fp f WHERE NOT EXISTS (SELECT 1 FROM sp WHERE sp.lon = f.lon AND sp.lat = f.lat)),
allp AS (SELECT point_id, lon, lat FROM sp UNION ALL SELECT point_id, lon, lat FROM np),
ls AS (SELECT d.date_id, p.point_id, s.min_temp, s.max_temp, s.min_temp_stamp, s.max_temp_stamp
       FROM state s JOIN alld d USING (valid_date) JOIN allp p USING (lon, lat)),
fin AS (
  SELECT coalesce(st.date_id, ls.date_id) AS date_id, coalesce(st.point_id, ls.point_id) AS point_id,
         CASE WHEN ls.min_temp_stamp IS NOT NULL THEN ls.min_temp ELSE st.min_temp END AS min_temp,
         CASE WHEN ls.max_temp_stamp IS NOT NULL THEN ls.max_temp ELSE st.max_temp END AS max_temp
  FROM st FULL JOIN ls ON st.date_id = ls.date_id AND st.point_id = ls.point_id)
SELECT CAST(f.date_id AS BIGINT) AS date_id, CAST(f.point_id AS BIGINT) AS point_id, d.valid_date, p.lon, p.lat, f.min_temp, f.max_temp
FROM fin f LEFT JOIN alld d ON d.date_id = f.date_id LEFT JOIN allp p ON p.point_id = f.point_id

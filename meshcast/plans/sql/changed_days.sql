WITH facts AS (
  SELECT t.file_id, d.valid_date, t.point_id, t.min_temp, t.max_temp
  FROM archive_temperature t JOIN archive_dates d USING (file_id, date_id)
  QUALIFY row_number() OVER (PARTITION BY t.file_id, d.valid_date, t.point_id ORDER BY t.date_id) = 1),
pairs AS (
  SELECT * FROM (SELECT lag(file_id) OVER (ORDER BY file_id) AS a, file_id AS b
                 FROM (SELECT DISTINCT file_id FROM archive_temperature)) WHERE a IS NOT NULL),
old AS (SELECT a, b, f.* FROM pairs JOIN facts f ON f.file_id = a),
new AS (SELECT a, b, f.* FROM pairs JOIN facts f ON f.file_id = b),
compared AS (
  SELECT a, b, valid_date, old.file_id IS NULL AS added, new.file_id IS NULL AS removed,
         old.min_temp IS DISTINCT FROM new.min_temp OR old.max_temp IS DISTINCT FROM new.max_temp AS differs
  FROM old FULL JOIN new USING (a, b, valid_date, point_id))
SELECT a AS old_file_id, b AS new_file_id, valid_date, count(*) FILTER (WHERE added) AS n_added,
       count(*) FILTER (WHERE removed) AS n_removed, count(*) FILTER (WHERE NOT added AND NOT removed AND differs) AS n_changed
FROM compared WHERE added OR removed OR differs GROUP BY a, b, valid_date

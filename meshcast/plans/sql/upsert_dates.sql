-- uses: _landing_cells
, stored AS (SELECT date_id, valid_date FROM archive_dates WHERE file_id = (SELECT max(file_id) FROM archive_dates)),
first_days AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY valid_date ORDER BY run, basetime, validtime, element) AS k FROM files) WHERE k = 1),
new_days AS (SELECT f.* FROM first_days f WHERE f.valid_date NOT IN (SELECT valid_date FROM stored))
SELECT date_id, valid_date, false AS is_new FROM stored
UNION ALL
SELECT (SELECT max(date_id) FROM stored) + row_number() OVER (ORDER BY run, basetime, validtime, element), valid_date, true FROM new_days

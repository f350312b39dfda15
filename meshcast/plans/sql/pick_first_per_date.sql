-- uses: _records
SELECT file_id, at_date, point_id, min_temp, max_temp FROM (SELECT *, row_number() OVER (PARTITION BY at_date ORDER BY file_id, point_id) AS k FROM dated) WHERE k = 1

-- uses: _records
SELECT CAST(strptime(at_date, '%Y%m%d') AS DATE) AS at_date, point_id, min_temp, max_temp FROM firsts ORDER BY at_date, point_id LIMIT 10

-- uses: _records
SELECT at_date, point_id, count(*) AS n FROM dated GROUP BY 1, 2 HAVING count(*) > 1

-- uses: _records
SELECT at_date, count(*) AS n FROM dated GROUP BY 1 HAVING count(*) > 1

-- uses: _lake
SELECT at_date, point_id, min_temp, max_temp FROM lake WHERE at_date BETWEEN (SELECT min(at_date) FROM lake) AND (SELECT min(at_date) FROM lake) + INTERVAL 6 DAY

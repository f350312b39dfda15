-- uses: _records
SELECT 'before' AS stage, count(*) AS n_rows, count(DISTINCT (at_date, point_id)) FILTER (WHERE at_date IS NOT NULL AND point_id IS NOT NULL) AS n_keys FROM dated
UNION ALL SELECT 'after', count(*), count(DISTINCT (at_date, point_id)) FILTER (WHERE at_date IS NOT NULL AND point_id IS NOT NULL) FROM firsts

SELECT max(point_id) AS max_id, count(*) AS n_rows, count(DISTINCT point_id) AS n_ids FROM (SELECT DISTINCT point_id, lon, lat FROM archive_points)

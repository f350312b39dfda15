SELECT DISTINCT point_id, lon, lat FROM archive_points

SELECT file_id, point_id, lon, lat FROM archive_points

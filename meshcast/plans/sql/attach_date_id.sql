-- uses: _landing_cells
, stored AS (SELECT date_id, valid_date FROM archive_dates WHERE file_id = (SELECT max(file_id) FROM archive_dates))
SELECT f.file_path, f.valid_date, s.date_id FROM files f JOIN stored s ON s.valid_date = f.valid_date

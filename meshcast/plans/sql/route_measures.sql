-- uses: _landing_cells
SELECT valid_date, lon, lat, min_temp, min_temp_stamp, max_temp, max_temp_stamp FROM state

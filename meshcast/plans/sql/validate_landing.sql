-- uses: _landing_cells
SELECT run, file_path, file_name, 'bad_name' AS rule, CAST(0 AS BIGINT) AS bad_features FROM checks WHERE NOT name_ok
UNION ALL SELECT run, file_path, file_name, 'bad_body', 0 FROM checks WHERE NOT body_ok
UNION ALL SELECT run, file_path, file_name, 'bad_geometry', n_geo FROM checks WHERE n_geo > 0
UNION ALL SELECT run, file_path, file_name, 'bad_value', n_val FROM checks WHERE n_val > 0

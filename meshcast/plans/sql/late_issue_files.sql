-- uses: _landing_cells
SELECT a.file_path, a.file_name, a.basetime, max(b.basetime) AS newer_basetime
FROM files a JOIN files b
  ON a.validtime = b.validtime AND a.element = b.element AND b.basetime > a.basetime
 AND (b.run < a.run OR (b.run = a.run AND (b.basetime, b.validtime, b.element) < (a.basetime, a.validtime, a.element)))
GROUP BY a.file_path, a.file_name, a.basetime

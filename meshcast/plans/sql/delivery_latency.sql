-- uses: _scan
, timed AS (
  SELECT *, try_strptime(basetime, '%Y%m%d%H%M%S') AS bt FROM scan WHERE basetime IS NOT NULL)
SELECT file_path, file_name, element,
       CAST(floor((epoch_us(landed_at) - epoch_us(bt)) / 1000000) AS BIGINT) AS latency_seconds,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY landed_at, file_path) AS INTEGER) AS delivery_no
FROM timed WHERE bt IS NOT NULL AND strftime(bt, '%Y%m%d%H%M%S') = basetime

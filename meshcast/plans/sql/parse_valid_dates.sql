SELECT file_id, date_id, valid_date, d AS at_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day
FROM (SELECT *, CASE WHEN regexp_full_match(valid_date, '[0-9]{8}') AND strftime(try_strptime(valid_date, '%Y%m%d'), '%Y%m%d') = valid_date
                     THEN CAST(try_strptime(valid_date, '%Y%m%d') AS DATE) END AS d FROM archive_dates)

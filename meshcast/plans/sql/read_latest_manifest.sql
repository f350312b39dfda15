SELECT DISTINCT basetime, validtime, elements FROM target_times
WHERE fetched_at = (SELECT max(fetched_at) FROM target_times)

SELECT value_text, v AS value_int, v IS NOT NULL AS is_valid, occurrences FROM (
  SELECT value_text, count(*) AS occurrences,
         CASE WHEN regexp_full_match(value_text, '-?[0-9]+([.]0+)?')
              THEN try_cast(regexp_replace(value_text, '[.]0+$', '') AS INTEGER) END AS v
  FROM (SELECT f.properties.value AS value_text
        FROM (SELECT unnest(features) AS f FROM landing_files WHERE features IS NOT NULL))
  WHERE value_text IS NOT NULL GROUP BY value_text)

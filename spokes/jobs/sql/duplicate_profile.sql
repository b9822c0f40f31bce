-- Per entity: raw rows, landed lines, replays, distinct and re-sent keys, NULL-key lines.
WITH lines AS (
  SELECT 'stations' AS entity, station_id AS k, _metadata_filename f, _metadata_file_row_number r FROM raw_stations
  UNION ALL SELECT 'bikes', bike_id, _metadata_filename, _metadata_file_row_number FROM raw_bikes
  UNION ALL SELECT 'users', user_id, _metadata_filename, _metadata_file_row_number FROM raw_users
  UNION ALL SELECT 'rentals', rental_id, _metadata_filename, _metadata_file_row_number FROM raw_rentals
), d AS (SELECT DISTINCT entity, k, f, r FROM lines),
per_key AS (SELECT entity, k, count(*) AS n FROM d GROUP BY entity, k)
SELECT l.entity, l.raw_rows, dl.distinct_lines, l.raw_rows - dl.distinct_lines AS replayed_rows,
  pk.distinct_keys, pk.resent_keys, pk.null_key_lines
FROM (SELECT entity, count(*) AS raw_rows FROM lines GROUP BY entity) l
JOIN (SELECT entity, count(*) AS distinct_lines FROM d GROUP BY entity) dl USING (entity)
JOIN (SELECT entity, count(*) FILTER (WHERE k IS NOT NULL) AS distinct_keys,
        count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS resent_keys,
        coalesce(sum(n) FILTER (WHERE k IS NULL), 0)::BIGINT AS null_key_lines
      FROM per_key GROUP BY entity) pk USING (entity)

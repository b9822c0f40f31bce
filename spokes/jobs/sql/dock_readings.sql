-- Usable dock readings: the last loaded per station and time.
WITH typed AS (
  SELECT station_id, bikes_available, docks_available, _load_timestamp, _metadata_filename, _metadata_file_row_number,
    CASE
      WHEN regexp_full_match(reported_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(reported_at, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(reported_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN TRY_STRPTIME(substr(reported_at, 1, 19), '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(reported_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
        THEN TRY_STRPTIME(substr(reported_at, 1, 19), '%Y-%m-%dT%H:%M:%S')
             - (CASE WHEN substr(reported_at, 20, 1) = '-' THEN -1 ELSE 1 END)
               * (CAST(substr(reported_at, 21, 2) AS INTEGER) * 60 + CAST(substr(reported_at, 24, 2) AS INTEGER)) * INTERVAL 1 MINUTE
    END AS moment
  FROM raw_dock_status
  WHERE station_id IS NOT NULL AND regexp_full_match(bikes_available, '[0-9]+') AND regexp_full_match(docks_available, '[0-9]+')
)
SELECT DISTINCT ON (station_id, moment) station_id, moment, CAST(bikes_available AS BIGINT) AS bikes, CAST(docks_available AS BIGINT) AS docks
FROM typed WHERE moment IS NOT NULL
ORDER BY station_id, moment, _load_timestamp DESC, _metadata_filename DESC, _metadata_file_row_number DESC

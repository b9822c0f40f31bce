-- Every landed rental line with typed times and numbers.
SELECT rental_id, user_id, bike_id, start_station_id, end_station_id,
  CASE
    WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN TRY_STRPTIME(start_time, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
      THEN TRY_STRPTIME(substr(start_time, 1, 19), '%Y-%m-%dT%H:%M:%S')
    WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
      THEN TRY_STRPTIME(substr(start_time, 1, 19), '%Y-%m-%dT%H:%M:%S')
           - (CASE WHEN substr(start_time, 20, 1) = '-' THEN -1 ELSE 1 END)
             * (CAST(substr(start_time, 21, 2) AS INTEGER) * 60 + CAST(substr(start_time, 24, 2) AS INTEGER))
             * INTERVAL 1 MINUTE
  END AS start_time,
  CASE
    WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN TRY_STRPTIME(end_time, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
      THEN TRY_STRPTIME(substr(end_time, 1, 19), '%Y-%m-%dT%H:%M:%S')
    WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
      THEN TRY_STRPTIME(substr(end_time, 1, 19), '%Y-%m-%dT%H:%M:%S')
           - (CASE WHEN substr(end_time, 20, 1) = '-' THEN -1 ELSE 1 END)
             * (CAST(substr(end_time, 21, 2) AS INTEGER) * 60 + CAST(substr(end_time, 24, 2) AS INTEGER))
             * INTERVAL 1 MINUTE
  END AS end_time,
  TRY_CAST(round(TRY_CAST(duration_sec AS DOUBLE)) AS BIGINT) AS duration_sec,
  TRY_CAST(distance_km AS DOUBLE) AS distance_km,
  TRY_CAST(price AS DOUBLE) AS price,
  channel, device_info, start_gps, end_gps,
  _load_timestamp, _metadata_filename, _metadata_file_row_number
FROM raw_rentals

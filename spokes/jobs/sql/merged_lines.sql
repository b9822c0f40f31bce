-- uses: typed_rental_lines, validated_users, validated_bikes, validated_stations
-- The fact of merging all accepted rental lines: identity of the first line, measures of the last, flagged by any.
WITH l AS (
  SELECT *, CASE WHEN duration_sec > 0 THEN distance_km / (duration_sec / 3600.0) END AS speed_kmh,
    row_number() OVER (PARTITION BY rental_id ORDER BY _load_timestamp, _metadata_filename, _metadata_file_row_number) AS nth,
    row_number() OVER (PARTITION BY rental_id ORDER BY _load_timestamp DESC, _metadata_filename DESC, _metadata_file_row_number DESC) AS nth_last
  FROM typed_rental_lines
  WHERE rental_id IS NOT NULL
    AND user_id IN (SELECT user_id FROM validated_users WHERE dq_status = 'VALID')
    AND bike_id IN (SELECT bike_id FROM validated_bikes WHERE dq_status = 'VALID')
    AND start_station_id IN (SELECT station_id FROM validated_stations WHERE dq_status = 'VALID')
), flags AS (
  SELECT rental_id, bool_or(coalesce(duration_sec < 60, false) OR coalesce(speed_kmh > 80, false) OR coalesce(distance_km = 0 AND duration_sec > 300, false)) AS is_flagged
  FROM l GROUP BY rental_id
)
SELECT f.rental_id, f.user_id, f.bike_id, f.start_station_id, f.end_station_id, f.start_time, f.end_time,
  m.duration_sec, m.distance_km, m.price, f.channel, m.speed_kmh,
  CASE WHEN m.duration_sec < 60 THEN 1 ELSE 0 END AS ultra_short_trip_flag,
  CASE WHEN m.duration_sec > 0 AND m.speed_kmh > 60 THEN 1 ELSE 0 END AS unrealistic_speed_flag,
  CASE WHEN m.end_time < m.start_time OR m.duration_sec < 0 OR m.distance_km < 0 THEN 'INVALID' ELSE 'VALID' END AS dq_status,
  flags.is_flagged
FROM l f JOIN l m ON f.rental_id = m.rental_id AND f.nth = 1 AND m.nth_last = 1 JOIN flags ON flags.rental_id = f.rental_id

-- uses: typed_rentals, validated_users, validated_bikes, validated_stations
-- Validated rentals: latest landed row per rental id, typed, reference-checked, with trip metrics.
WITH kept AS (
  SELECT * FROM typed_rentals
  WHERE user_id IN (SELECT user_id FROM validated_users WHERE dq_status = 'VALID')
    AND bike_id IN (SELECT bike_id FROM validated_bikes WHERE dq_status = 'VALID')
    AND start_station_id IN (SELECT station_id FROM validated_stations WHERE dq_status = 'VALID')
), measured AS (
  SELECT *, CASE WHEN duration_sec > 0 THEN distance_km / (duration_sec / 3600.0) END AS speed_kmh
  FROM kept
)
SELECT rental_id, user_id, bike_id, start_station_id, end_station_id, start_time, end_time,
  duration_sec, distance_km, price, channel, device_info, start_gps, end_gps, _load_timestamp,
  speed_kmh,
  CASE WHEN duration_sec < 60 THEN 1 ELSE 0 END AS ultra_short_trip_flag,
  CASE WHEN duration_sec > 0 AND speed_kmh > 60 THEN 1 ELSE 0 END AS unrealistic_speed_flag,
  CASE WHEN end_time < start_time OR duration_sec < 0 OR distance_km < 0 THEN 'INVALID' ELSE 'VALID' END AS dq_status,
  TIMESTAMP '@AS_OF_DATE@ 00:00:00' AS validated_at
FROM measured

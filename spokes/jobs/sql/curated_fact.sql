-- uses: validated_rentals
-- Curated rental fact of a full refresh into an empty fact: validated rentals with an id, stamped and flagged.
SELECT rental_id, user_id, bike_id, start_station_id, end_station_id, start_time, end_time,
  duration_sec, distance_km, price, channel, speed_kmh, ultra_short_trip_flag, unrealistic_speed_flag,
  dq_status, TIMESTAMP '2026-03-01 00:00:00' AS ingestion_ts,
  (coalesce(duration_sec < 60, false) OR coalesce(speed_kmh > 80, false)
   OR coalesce(distance_km = 0 AND duration_sec > 300, false)) AS is_flagged
FROM validated_rentals WHERE rental_id IS NOT NULL

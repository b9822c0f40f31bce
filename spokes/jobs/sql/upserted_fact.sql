-- runs: validated_rentals
-- Rental fact after merging the first run's and then the second run's validated rentals into an empty fact.
WITH r1 AS (SELECT * FROM validated_rentals_r1 WHERE rental_id IS NOT NULL),
r2 AS (SELECT * FROM validated_rentals_r2 WHERE rental_id IS NOT NULL)
SELECT coalesce(r1.rental_id, r2.rental_id) AS rental_id,
  CASE WHEN r1.rental_id IS NOT NULL THEN r1.user_id ELSE r2.user_id END AS user_id,
  CASE WHEN r1.rental_id IS NOT NULL THEN r1.bike_id ELSE r2.bike_id END AS bike_id,
  CASE WHEN r1.rental_id IS NOT NULL THEN r1.start_station_id ELSE r2.start_station_id END AS start_station_id,
  CASE WHEN r1.rental_id IS NOT NULL THEN r1.end_station_id ELSE r2.end_station_id END AS end_station_id,
  CASE WHEN r1.rental_id IS NOT NULL THEN r1.start_time ELSE r2.start_time END AS start_time,
  CASE WHEN r1.rental_id IS NOT NULL THEN r1.end_time ELSE r2.end_time END AS end_time,
  CASE WHEN r2.rental_id IS NOT NULL THEN r2.duration_sec ELSE r1.duration_sec END AS duration_sec,
  CASE WHEN r2.rental_id IS NOT NULL THEN r2.distance_km ELSE r1.distance_km END AS distance_km,
  CASE WHEN r2.rental_id IS NOT NULL THEN r2.price ELSE r1.price END AS price,
  CASE WHEN r1.rental_id IS NOT NULL THEN r1.channel ELSE r2.channel END AS channel,
  CASE WHEN r2.rental_id IS NOT NULL THEN r2.speed_kmh ELSE r1.speed_kmh END AS speed_kmh,
  CASE WHEN r2.rental_id IS NOT NULL THEN r2.ultra_short_trip_flag ELSE r1.ultra_short_trip_flag END AS ultra_short_trip_flag,
  CASE WHEN r2.rental_id IS NOT NULL THEN r2.unrealistic_speed_flag ELSE r1.unrealistic_speed_flag END AS unrealistic_speed_flag,
  CASE WHEN r2.rental_id IS NOT NULL THEN r2.dq_status ELSE r1.dq_status END AS dq_status,
  CASE WHEN r2.rental_id IS NOT NULL THEN TIMESTAMP '2026-03-01 00:00:00' ELSE TIMESTAMP '2025-09-01 00:00:00' END AS ingestion_ts,
  false AS is_flagged
FROM r1 FULL OUTER JOIN r2 ON r1.rental_id = r2.rental_id

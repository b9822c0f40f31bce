-- runs: validated_rentals
-- uses: rental_changes
-- The first run's fact with the inserts and updates between the runs merged in.
WITH f1 AS (SELECT * FROM validated_rentals_r1 WHERE rental_id IS NOT NULL),
c AS (
  SELECT n.* FROM validated_rentals_r2 n JOIN rental_changes ch ON ch.rental_id = n.rental_id
  WHERE ch.change_type IN ('INSERT', 'UPDATE')
)
SELECT coalesce(f1.rental_id, c.rental_id) AS rental_id,
  CASE WHEN f1.rental_id IS NOT NULL THEN f1.user_id ELSE c.user_id END AS user_id,
  CASE WHEN f1.rental_id IS NOT NULL THEN f1.bike_id ELSE c.bike_id END AS bike_id,
  CASE WHEN f1.rental_id IS NOT NULL THEN f1.start_station_id ELSE c.start_station_id END AS start_station_id,
  CASE WHEN f1.rental_id IS NOT NULL THEN f1.end_station_id ELSE c.end_station_id END AS end_station_id,
  CASE WHEN f1.rental_id IS NOT NULL THEN f1.start_time ELSE c.start_time END AS start_time,
  CASE WHEN f1.rental_id IS NOT NULL THEN f1.end_time ELSE c.end_time END AS end_time,
  CASE WHEN c.rental_id IS NOT NULL THEN c.duration_sec ELSE f1.duration_sec END AS duration_sec,
  CASE WHEN c.rental_id IS NOT NULL THEN c.distance_km ELSE f1.distance_km END AS distance_km,
  CASE WHEN c.rental_id IS NOT NULL THEN c.price ELSE f1.price END AS price,
  CASE WHEN f1.rental_id IS NOT NULL THEN f1.channel ELSE c.channel END AS channel,
  CASE WHEN c.rental_id IS NOT NULL THEN c.speed_kmh ELSE f1.speed_kmh END AS speed_kmh,
  CASE WHEN c.rental_id IS NOT NULL THEN c.ultra_short_trip_flag ELSE f1.ultra_short_trip_flag END AS ultra_short_trip_flag,
  CASE WHEN c.rental_id IS NOT NULL THEN c.unrealistic_speed_flag ELSE f1.unrealistic_speed_flag END AS unrealistic_speed_flag,
  CASE WHEN c.rental_id IS NOT NULL THEN c.dq_status ELSE f1.dq_status END AS dq_status,
  CASE WHEN c.rental_id IS NOT NULL THEN TIMESTAMP '2026-03-01 00:00:00' ELSE TIMESTAMP '2025-09-01 00:00:00' END AS ingestion_ts,
  false AS is_flagged
FROM f1 FULL OUTER JOIN c ON f1.rental_id = c.rental_id

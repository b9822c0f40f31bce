-- runs: validated_rentals
-- Inserts, updates and deletes of validated rentals between the two runs, with the new price.
WITH o AS (SELECT * EXCLUDE (validated_at) FROM validated_rentals_r1 WHERE rental_id IS NOT NULL),
n AS (SELECT * EXCLUDE (validated_at) FROM validated_rentals_r2 WHERE rental_id IS NOT NULL)
SELECT coalesce(n.rental_id, o.rental_id) AS rental_id,
  CASE WHEN o.rental_id IS NULL THEN 'INSERT' WHEN n.rental_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change_type,
  n.price
FROM o FULL OUTER JOIN n ON o.rental_id = n.rental_id
WHERE o.rental_id IS NULL OR n.rental_id IS NULL
  OR o.user_id IS DISTINCT FROM n.user_id OR o.bike_id IS DISTINCT FROM n.bike_id
  OR o.start_station_id IS DISTINCT FROM n.start_station_id OR o.end_station_id IS DISTINCT FROM n.end_station_id
  OR o.start_time IS DISTINCT FROM n.start_time OR o.end_time IS DISTINCT FROM n.end_time
  OR o.duration_sec IS DISTINCT FROM n.duration_sec OR o.distance_km IS DISTINCT FROM n.distance_km
  OR o.price IS DISTINCT FROM n.price OR o.channel IS DISTINCT FROM n.channel OR o.device_info IS DISTINCT FROM n.device_info
  OR o.start_gps IS DISTINCT FROM n.start_gps OR o.end_gps IS DISTINCT FROM n.end_gps
  OR o._load_timestamp IS DISTINCT FROM n._load_timestamp OR o.speed_kmh IS DISTINCT FROM n.speed_kmh
  OR o.ultra_short_trip_flag IS DISTINCT FROM n.ultra_short_trip_flag
  OR o.unrealistic_speed_flag IS DISTINCT FROM n.unrealistic_speed_flag OR o.dq_status IS DISTINCT FROM n.dq_status

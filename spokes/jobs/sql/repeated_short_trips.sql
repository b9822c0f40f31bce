-- uses: validated_rentals
-- Short trips that are at least the rider's second short trip within the trailing 24 hours.
WITH s AS (
  SELECT rental_id, user_id, start_time FROM validated_rentals
  WHERE user_id IS NOT NULL AND start_time IS NOT NULL AND duration_sec IS NOT NULL AND duration_sec < 120
)
SELECT a.rental_id, a.user_id, a.start_time, count(*) AS short_trips_24h
FROM s a JOIN s b ON a.user_id = b.user_id
  AND b.start_time <= a.start_time AND b.start_time > a.start_time - INTERVAL 24 HOUR
GROUP BY a.rental_id, a.user_id, a.start_time HAVING count(*) >= 2

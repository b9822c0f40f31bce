-- uses: validated_users, validated_bikes, validated_stations, latest_rental_lines
-- Deduplicated rentals dropped by the reference check, with the first failed reference.
SELECT rental_id, user_id, bike_id, start_station_id,
  CASE WHEN user_id NOT IN (SELECT user_id FROM validated_users WHERE dq_status = 'VALID' AND user_id IS NOT NULL) OR user_id IS NULL THEN 'user'
       WHEN bike_id NOT IN (SELECT bike_id FROM validated_bikes WHERE dq_status = 'VALID' AND bike_id IS NOT NULL) OR bike_id IS NULL THEN 'bike'
       WHEN start_station_id NOT IN (SELECT station_id FROM validated_stations WHERE dq_status = 'VALID' AND station_id IS NOT NULL) OR start_station_id IS NULL THEN 'start_station'
  END AS failed_reference
FROM latest_rental_lines
WHERE user_id IS NULL OR bike_id IS NULL OR start_station_id IS NULL
  OR user_id NOT IN (SELECT user_id FROM validated_users WHERE dq_status = 'VALID' AND user_id IS NOT NULL)
  OR bike_id NOT IN (SELECT bike_id FROM validated_bikes WHERE dq_status = 'VALID' AND bike_id IS NOT NULL)
  OR start_station_id NOT IN (SELECT station_id FROM validated_stations WHERE dq_status = 'VALID' AND station_id IS NOT NULL)

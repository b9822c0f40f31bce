-- uses: validated_rentals
-- Each rental's rider city from the latest rider line loaded by the trip's start.
SELECT r.rental_id, r.user_id, r.start_time,
  (SELECT u.city FROM raw_users u WHERE u.user_id = r.user_id AND u._load_timestamp <= r.start_time
   ORDER BY u._load_timestamp DESC, u._metadata_filename DESC, u._metadata_file_row_number DESC LIMIT 1) AS city_at_trip
FROM validated_rentals r WHERE r.user_id IS NOT NULL AND r.start_time IS NOT NULL

-- uses: gps_mismatch_base
-- Rentals whose start GPS lies more than 200 m from the start station.
SELECT rental_id, start_distance_m FROM gps_mismatch_base WHERE start_distance_m > 200

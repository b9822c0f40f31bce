-- uses: validated_rentals, validated_bikes
-- Rentals of e-bikes whose latest battery reading is zero.
SELECT r.rental_id, r.bike_id FROM validated_rentals r
JOIN validated_bikes b ON r.bike_id = b.bike_id WHERE b.bike_type = 'EBIKE' AND b.battery_level = 0

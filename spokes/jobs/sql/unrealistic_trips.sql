-- uses: validated_rentals
-- Rentals with speed over 60 km/h or distance over 100 km.
SELECT rental_id, speed_kmh, distance_km FROM validated_rentals
WHERE coalesce(speed_kmh > 60, false) OR coalesce(distance_km > 100, false)

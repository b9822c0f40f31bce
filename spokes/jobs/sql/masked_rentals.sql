-- uses: validated_rentals
-- Validated rentals with trip GPS masked for the ANALYST role.
SELECT * REPLACE ('***MASKED***' AS start_gps, '***MASKED***' AS end_gps) FROM validated_rentals

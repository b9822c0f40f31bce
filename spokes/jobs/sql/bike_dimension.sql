-- uses: validated_bikes
-- Current-state bike dimension from VALID bikes.
SELECT bike_id, bike_type, status, CAST(round(battery_level) AS BIGINT) AS battery_level, status = 'ACTIVE' AS is_active
FROM validated_bikes WHERE dq_status = 'VALID'

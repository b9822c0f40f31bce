-- uses: validated_stations
-- Current-state station dimension from VALID stations.
SELECT station_id, station_name, city_zone, capacity, status = 'ACTIVE' AS is_active
FROM validated_stations WHERE dq_status = 'VALID'

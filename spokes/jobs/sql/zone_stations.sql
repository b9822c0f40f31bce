-- uses: validated_stations
-- VALID stations in zones granted to the OPS_WEST role.
SELECT station_id, station_name, city_zone FROM validated_stations
WHERE dq_status = 'VALID' AND city_zone IN (SELECT city_zone FROM zone_grants WHERE role_name = 'OPS_WEST')

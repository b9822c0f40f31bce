-- uses: validated_stations, validated_bikes, validated_users, validated_rentals, orphans
-- Every data-quality exception of the four entities.
SELECT 'stations' AS entity, station_id AS entity_key, dq_reason AS reason FROM validated_stations WHERE dq_status <> 'VALID'
UNION ALL SELECT 'bikes', bike_id, dq_reason FROM validated_bikes WHERE dq_status <> 'VALID'
UNION ALL SELECT 'users', user_id, dq_reason FROM validated_users WHERE dq_status <> 'VALID'
UNION ALL SELECT 'rentals', rental_id, 'INVALID_RENTAL' FROM validated_rentals WHERE dq_status <> 'VALID'
UNION ALL SELECT 'rentals', rental_id, 'ORPHAN_' || upper(failed_reference) FROM orphans

-- uses: validated_rentals, repeated_short_trips, gps_mismatches, geofence_breaches, unrealistic_trips, zero_battery_rentals, shared_devices
-- One row per rental and anomaly rule met, with the rule's severity.
SELECT rental_id, 'REPEATED_SHORT_TRIPS' AS rule, 'HIGH' AS severity FROM repeated_short_trips
UNION ALL SELECT rental_id, 'GPS_MISMATCH', 'HIGH' FROM gps_mismatches
UNION ALL SELECT rental_id, 'UNREALISTIC_TRIP', 'MED' FROM unrealistic_trips
UNION ALL SELECT rental_id, 'ZERO_BATTERY_START', 'MED' FROM zero_battery_rentals
UNION ALL SELECT rental_id, 'DEVICE_REUSE', 'MED' FROM validated_rentals WHERE device_info IN (SELECT device_info FROM shared_devices)
UNION ALL SELECT rental_id, 'OUTSIDE_GEOFENCE', 'LOW' FROM geofence_breaches

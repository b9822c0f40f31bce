-- uses: validated_bikes
-- VALID bikes passing each fleet-health check separately.
SELECT count(*) AS total_bikes,
  count(*) FILTER (WHERE status = 'ACTIVE') AS status_ok,
  count(*) FILTER (WHERE coalesce(battery_level >= 25, true)) AS battery_ok,
  count(*) FILTER (WHERE coalesce(date_diff('day', last_service_date, DATE '2026-03-01') <= 180, true)) AS service_ok,
  count(*) FILTER (WHERE odometer_km <= 8000) AS odometer_ok
FROM validated_bikes WHERE dq_status = 'VALID'

-- uses: validated_bikes
-- Share of VALID bikes passing every health check.
SELECT h AS healthy_bikes, t AS total_bikes,
  CASE WHEN t > 0 THEN ((h * 20000 + t) // (2 * t)) / 100.0 END::DOUBLE AS fleet_health_index
FROM (SELECT count(*) FILTER (WHERE status = 'ACTIVE' AND coalesce(battery_level >= 25, true)
        AND coalesce(date_diff('day', last_service_date, DATE '2026-03-01') <= 180, true) AND odometer_km <= 8000) AS h,
        count(*) AS t
      FROM validated_bikes WHERE dq_status = 'VALID')

-- uses: validated_rentals
-- Share of validated rentals that are ultra-short or unrealistically fast.
SELECT anomalies, total,
  CASE WHEN total > 0 THEN ((anomalies * 20000 + total) // (2 * total)) / 100.0 END::DOUBLE AS anomaly_percentage
FROM (SELECT count(*) FILTER (WHERE ultra_short_trip_flag = 1 OR unrealistic_speed_flag = 1) AS anomalies, count(*) AS total
      FROM validated_rentals)

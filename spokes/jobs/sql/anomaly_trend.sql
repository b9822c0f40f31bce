-- uses: validated_rentals
-- Anomaly score per calendar month of trip start.
SELECT month, anomalies, total,
  CASE WHEN total > 0 THEN ((anomalies * 20000 + total) // (2 * total)) / 100.0 END::DOUBLE AS anomaly_percentage
FROM (SELECT date_trunc('month', start_time)::DATE AS month,
        count(*) FILTER (WHERE ultra_short_trip_flag = 1 OR unrealistic_speed_flag = 1) AS anomalies, count(*) AS total
      FROM validated_rentals GROUP BY 1)

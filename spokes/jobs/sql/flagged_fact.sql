-- uses: upserted_fact
-- The merged fact with anomaly flags set.
SELECT rental_id, duration_sec, distance_km, speed_kmh,
  (is_flagged OR coalesce(duration_sec < 60, false) OR coalesce(speed_kmh > 80, false)
   OR coalesce(distance_km = 0 AND duration_sec > 300, false)) AS is_flagged
FROM upserted_fact

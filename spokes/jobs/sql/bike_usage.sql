-- uses: curated_fact, validated_bikes
-- Per VALID bike: trips, kilometres, ride hours and share of the year in use.
SELECT b.bike_id, count(f.rental_id) AS trips, coalesce(sum(f.distance_km), 0)::DOUBLE AS total_km,
  coalesce(sum(CASE WHEN f.duration_sec > 0 THEN f.duration_sec END), 0) / 3600.0 AS ride_hours,
  ((coalesce(sum(CASE WHEN f.duration_sec > 0 THEN f.duration_sec END), 0) * 20000 + 31536000) // (2 * 31536000)) / 100.0 AS utilization_pct
FROM validated_bikes b LEFT JOIN curated_fact f ON f.bike_id = b.bike_id AND f.dq_status = 'VALID'
WHERE b.dq_status = 'VALID' GROUP BY b.bike_id

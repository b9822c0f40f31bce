-- uses: validated_rentals, validated_stations, gps_mismatch_base
-- Trip ends away from their recorded station, with the nearest of all valid stations.
WITH st AS (
  SELECT station_id, latitude AS la, longitude AS lo FROM validated_stations
  WHERE dq_status = 'VALID' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), ends AS (
  SELECT r.rental_id, 'START' AS trip_end, r.start_station_id AS recorded_station_id, r.start_gps AS gps, d.start_distance_m AS off_m
  FROM validated_rentals r JOIN gps_mismatch_base d USING (rental_id)
  UNION ALL
  SELECT r.rental_id, 'END', r.end_station_id, r.end_gps, d.end_distance_m
  FROM validated_rentals r JOIN gps_mismatch_base d USING (rental_id)
), pts AS (
  SELECT *, TRY_CAST(split_part(gps, ',', 1) AS DOUBLE) AS la, TRY_CAST(split_part(gps, ',', 2) AS DOUBLE) AS lo FROM ends
  WHERE regexp_full_match(gps, '-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?') AND coalesce(off_m > 500, true)
), ok AS (
  SELECT * FROM pts WHERE la BETWEEN -90 AND 90 AND lo BETWEEN -180 AND 180
), near AS (
  SELECT p.la, p.lo, min({'m': 2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(st.la - p.la) / 2), 2) + cos(radians(p.la)) * cos(radians(st.la)) * pow(sin(radians(st.lo - p.lo) / 2), 2)))), 'id': station_id}) AS best
  FROM (SELECT DISTINCT la, lo FROM ok) p CROSS JOIN st GROUP BY 1, 2
)
SELECT rental_id, trip_end, recorded_station_id, best.id AS nearest_station_id, best.m AS distance_m FROM ok LEFT JOIN near USING (la, lo)

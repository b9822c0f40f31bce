-- uses: validated_rentals
-- Great-circle kilometres between each validated rental's start and end GPS points.
WITH p AS (
  SELECT rental_id,
    CASE WHEN regexp_full_match(start_gps, '-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(split_part(start_gps, ',', 1) AS DOUBLE) END AS lat1,
    CASE WHEN regexp_full_match(start_gps, '-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(split_part(start_gps, ',', 2) AS DOUBLE) END AS lon1,
    CASE WHEN regexp_full_match(end_gps, '-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(split_part(end_gps, ',', 1) AS DOUBLE) END AS lat2,
    CASE WHEN regexp_full_match(end_gps, '-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(split_part(end_gps, ',', 2) AS DOUBLE) END AS lon2
  FROM validated_rentals
)
SELECT rental_id,
  CASE WHEN lat1 BETWEEN -90 AND 90 AND lon1 BETWEEN -180 AND 180 AND lat2 BETWEEN -90 AND 90 AND lon2 BETWEEN -180 AND 180
       THEN 2 * 6371.0 * asin(sqrt(least(1.0,
         pow(sin(radians(lat2 - lat1) / 2), 2) + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2))))
  END AS gps_km
FROM p

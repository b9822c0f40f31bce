-- uses: validated_rentals, validated_stations
-- Start and end GPS distances to their stations for every validated rental.
WITH pts AS (
  SELECT rental_id, start_station_id, end_station_id,
    CASE WHEN regexp_full_match(start_gps, '-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(split_part(start_gps, ',', 1) AS DOUBLE) END AS la1,
    CASE WHEN regexp_full_match(start_gps, '-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(split_part(start_gps, ',', 2) AS DOUBLE) END AS lo1,
    CASE WHEN regexp_full_match(end_gps, '-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(split_part(end_gps, ',', 1) AS DOUBLE) END AS la2,
    CASE WHEN regexp_full_match(end_gps, '-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(split_part(end_gps, ',', 2) AS DOUBLE) END AS lo2
  FROM validated_rentals
), st AS (
  SELECT station_id, CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 THEN latitude END AS la,
    CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 THEN longitude END AS lo
  FROM validated_stations WHERE station_id IS NOT NULL
), d AS (
  SELECT p.rental_id,
    CASE WHEN p.la1 BETWEEN -90 AND 90 AND p.lo1 BETWEEN -180 AND 180 AND s1.la IS NOT NULL THEN
      2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(s1.la - p.la1) / 2), 2) + cos(radians(p.la1)) * cos(radians(s1.la)) * pow(sin(radians(s1.lo - p.lo1) / 2), 2)))) END AS start_distance_m,
    CASE WHEN p.la2 BETWEEN -90 AND 90 AND p.lo2 BETWEEN -180 AND 180 AND s2.la IS NOT NULL THEN
      2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(s2.la - p.la2) / 2), 2) + cos(radians(p.la2)) * cos(radians(s2.la)) * pow(sin(radians(s2.lo - p.lo2) / 2), 2)))) END AS end_distance_m
  FROM pts p LEFT JOIN st s1 ON p.start_station_id = s1.station_id LEFT JOIN st s2 ON p.end_station_id = s2.station_id
)
SELECT rental_id, start_distance_m, end_distance_m FROM d

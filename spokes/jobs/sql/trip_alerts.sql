-- Alert rows per landed rental line and trip rule broken.
WITH lines AS (
  SELECT _metadata_filename, _metadata_file_row_number, rental_id,
    TRY_CAST(round(TRY_CAST(duration_sec AS DOUBLE)) AS BIGINT) AS dur, TRY_CAST(distance_km AS DOUBLE) AS dist
  FROM (SELECT DISTINCT ON (_metadata_filename, _metadata_file_row_number) * FROM raw_rentals)
)
SELECT _metadata_filename, _metadata_file_row_number, rental_id, 'ULTRA_SHORT' AS rule FROM lines WHERE dur < 60
UNION ALL SELECT _metadata_filename, _metadata_file_row_number, rental_id, 'TOO_FAST' FROM lines WHERE dur > 0 AND dist / (dur / 3600.0) > 80
UNION ALL SELECT _metadata_filename, _metadata_file_row_number, rental_id, 'STATIONARY' FROM lines WHERE dist = 0 AND dur > 300

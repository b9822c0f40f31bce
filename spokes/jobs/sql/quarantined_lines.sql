-- uses: utc_times
-- Unusable rental lines with the first reason, once per landed line.
WITH lines AS (SELECT DISTINCT ON (_metadata_filename, _metadata_file_row_number) * FROM raw_rentals)
SELECT * FROM (
  SELECT l._metadata_filename, l._metadata_file_row_number, l.rental_id,
    CASE WHEN l.rental_id IS NULL THEN 'MISSING_ID'
         WHEN u.start_time_utc IS NULL THEN 'BAD_START_TIME'
         WHEN TRY_CAST(l.duration_sec AS DOUBLE) IS NULL THEN 'BAD_DURATION'
         WHEN TRY_CAST(l.price AS DOUBLE) IS NULL THEN 'BAD_PRICE' END AS reason
  FROM lines l JOIN utc_times u USING (_metadata_filename, _metadata_file_row_number)
) WHERE reason IS NOT NULL

-- uses: utc_times
-- Per load batch of rentals: rows, landed lines, distinct rentals and lines failing validity.
WITH l AS (
  SELECT _load_timestamp, _metadata_filename, _metadata_file_row_number, count(*) AS copies, any_value(rental_id) AS rental_id,
    any_value(duration_sec) AS duration_sec, any_value(distance_km) AS distance_km
  FROM raw_rentals GROUP BY 1, 2, 3
), b AS (
  SELECT l.*, (coalesce(u.end_time_utc < u.start_time_utc, false)
     OR coalesce(TRY_CAST(round(TRY_CAST(l.duration_sec AS DOUBLE)) AS BIGINT) < 0, false)
     OR coalesce(TRY_CAST(l.distance_km AS DOUBLE) < 0, false)) AS bad
  FROM l JOIN utc_times u USING (_metadata_filename, _metadata_file_row_number)
)
SELECT _load_timestamp AS load_time, sum(copies)::BIGINT AS rows_in, count(*) AS distinct_lines,
  count(DISTINCT rental_id) AS distinct_rentals, count(*) FILTER (WHERE bad) AS dq_failures,
  CAST(NULL AS BIGINT) AS runtime_ms
FROM b GROUP BY 1

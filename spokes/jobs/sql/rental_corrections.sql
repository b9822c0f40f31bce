-- Rentals re-sent with a different price or duration text: versions, first and latest values.
WITH lines AS (
  SELECT DISTINCT ON (_metadata_filename, _metadata_file_row_number) * FROM raw_rentals WHERE rental_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY _load_timestamp, _metadata_filename, _metadata_file_row_number) AS first_rn,
    row_number() OVER (PARTITION BY rental_id ORDER BY _load_timestamp DESC, _metadata_filename DESC, _metadata_file_row_number DESC) AS last_rn
  FROM lines
), per AS (
  SELECT rental_id, count(*) AS versions,
    count(DISTINCT coalesce(price, chr(0) || 'null') || chr(1) || coalesce(duration_sec, chr(0) || 'null')) AS variants,
    max(price) FILTER (WHERE first_rn = 1) AS first_price, max(price) FILTER (WHERE last_rn = 1) AS latest_price,
    max(duration_sec) FILTER (WHERE first_rn = 1) AS first_duration, max(duration_sec) FILTER (WHERE last_rn = 1) AS latest_duration
  FROM ranked GROUP BY rental_id
)
SELECT rental_id, versions, first_price, latest_price, first_duration, latest_duration FROM per WHERE variants > 1

-- Latest raw row of every rental id, NULL ids as one group.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY
      _load_timestamp DESC, _metadata_filename DESC, _metadata_file_row_number DESC) AS rn
  FROM raw_rentals
) WHERE rn = 1

-- uses: typed_rental_lines
-- The latest line of every rental id.
SELECT * FROM typed_rental_lines
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY
  _load_timestamp DESC, _metadata_filename DESC, _metadata_file_row_number DESC) = 1

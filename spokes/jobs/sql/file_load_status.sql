-- Per (entity, landed file): distinct lines, replayed rows, last line number and load time.
WITH lines AS (
  SELECT 'stations' AS entity, _metadata_filename f, _metadata_file_row_number r, _load_timestamp t FROM raw_stations
  UNION ALL SELECT 'bikes', _metadata_filename, _metadata_file_row_number, _load_timestamp FROM raw_bikes
  UNION ALL SELECT 'users', _metadata_filename, _metadata_file_row_number, _load_timestamp FROM raw_users
  UNION ALL SELECT 'rentals', _metadata_filename, _metadata_file_row_number, _load_timestamp FROM raw_rentals
)
SELECT entity, f AS file_name, count(DISTINCT r) AS rows_loaded, count(*) - count(DISTINCT r) AS replayed_rows,
  max(r) AS last_row, max(t) AS loaded_at
FROM lines GROUP BY entity, f

-- uses: utc_times
-- Departures per raw start station and hour-aligned 15-minute window, from each rental's first-loaded line.
WITH first AS (
  SELECT * FROM (
    SELECT r.rental_id, r.start_station_id, u.start_time_utc,
      row_number() OVER (PARTITION BY r.rental_id ORDER BY r._load_timestamp, r._metadata_filename, r._metadata_file_row_number) AS rn
    FROM raw_rentals r JOIN utc_times u USING (_metadata_filename, _metadata_file_row_number)
    WHERE r.rental_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT start_station_id, time_bucket(INTERVAL 15 MINUTE, start_time_utc) AS window_start, count(*) AS departures
FROM first WHERE start_time_utc IS NOT NULL GROUP BY 1, 2

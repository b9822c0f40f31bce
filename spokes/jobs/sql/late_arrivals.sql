-- uses: utc_times
-- Per load batch: lines with a start time, late lines and the worst delay in days.
WITH l AS (
  SELECT DISTINCT _metadata_filename, _metadata_file_row_number, _load_timestamp FROM raw_rentals
), t AS (
  SELECT DISTINCT _metadata_filename, _metadata_file_row_number, start_time_utc FROM utc_times
), d AS (
  SELECT l._load_timestamp, date_diff('day', CAST(t.start_time_utc AS DATE), CAST(timezone('UTC', l._load_timestamp) AS DATE)) AS lag
  FROM l JOIN t USING (_metadata_filename, _metadata_file_row_number)
)
SELECT _load_timestamp AS load_time, count(lag) AS lines, count(*) FILTER (WHERE lag > 1) AS late_lines,
  CAST(coalesce(max(lag) FILTER (WHERE lag > 1), 0) AS INTEGER) AS max_lateness_days
FROM d GROUP BY 1

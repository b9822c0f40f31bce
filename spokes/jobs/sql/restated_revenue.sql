-- uses: typed_rental_lines
-- Revenue per ride month as every monthly close saw it: the latest line of each rental by then.
WITH closes AS (
  SELECT CAST(c AS DATE) AS close_date, timezone('UTC', c) AS at
  FROM (SELECT unnest(generate_series(date_trunc('month', timezone('UTC', min(_load_timestamp))) + INTERVAL 1 DAY,
      timezone('UTC', max(_load_timestamp)) + INTERVAL 2 MONTH, INTERVAL 1 MONTH)) AS c FROM raw_rentals)
  WHERE timezone('UTC', c) > (SELECT min(_load_timestamp) FROM raw_rentals)
    AND timezone('UTC', c - INTERVAL 1 MONTH) <= (SELECT max(_load_timestamp) FROM raw_rentals)
), seen AS (
  SELECT close_date, l.* FROM closes JOIN typed_rental_lines l ON l._load_timestamp < closes.at WHERE rental_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY close_date, rental_id
    ORDER BY _load_timestamp DESC, _metadata_filename DESC, _metadata_file_row_number DESC) = 1
), books AS (
  SELECT close_date, CAST(date_trunc('month', start_time) AS DATE) AS ride_month, count(*) AS rentals,
    CAST(round(coalesce(sum(CAST(price AS DECIMAL(30, 4))), 0), 2) AS DOUBLE) AS revenue
  FROM seen
  WHERE start_time IS NOT NULL AND NOT coalesce(end_time < start_time OR duration_sec < 0 OR distance_km < 0, false)
  GROUP BY ALL
), shown AS (
  SELECT * FROM books WHERE ride_month < date_trunc('month', close_date)
)
SELECT s.close_date, s.ride_month, s.rentals, s.revenue, round(s.revenue - p.revenue, 2) AS change
FROM shown s LEFT JOIN shown p ON p.ride_month = s.ride_month AND p.close_date = s.close_date - INTERVAL 1 MONTH

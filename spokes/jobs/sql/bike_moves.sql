-- uses: typed_rentals
-- Moves of bikes between stations that no rental explains.
SELECT rental_id, next_id AS next_rental_id, bike_id, end_station_id AS from_station_id, next_station AS to_station_id,
  end_time AS left_at, next_start AS found_at, coalesce(next_start < end_time, false) AS overlaps
FROM (
  SELECT *, lead(rental_id) OVER w AS next_id, lead(start_station_id) OVER w AS next_station, lead(start_time) OVER w AS next_start
  FROM typed_rentals WHERE rental_id IS NOT NULL AND bike_id IS NOT NULL AND start_time IS NOT NULL
  WINDOW w AS (PARTITION BY bike_id ORDER BY start_time, rental_id)
)
WHERE end_station_id <> next_station

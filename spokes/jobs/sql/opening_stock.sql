-- uses: typed_rentals, validated_stations
-- Range of opening stock per station and day that leaves a bike and a free dock all day.
WITH moves AS (
  SELECT start_station_id AS station_id, start_time AS moment, -1 AS change FROM typed_rentals WHERE rental_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, end_time, 1 FROM typed_rentals WHERE rental_id IS NOT NULL
), net AS (
  SELECT station_id, moment, sum(change) AS change FROM moves WHERE station_id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL
), stock AS (
  SELECT station_id, CAST(moment AS DATE) AS ride_date, sum(change) OVER (PARTITION BY station_id, CAST(moment AS DATE) ORDER BY moment) AS level FROM net
), days AS (
  SELECT station_id, ride_date, CAST(least(min(level), 0) AS BIGINT) AS lowest_change, CAST(greatest(max(level), 0) AS BIGINT) AS highest_change
  FROM stock GROUP BY ALL
)
SELECT station_id, ride_date, lowest_change, highest_change, 1 - lowest_change AS min_opening,
  capacity - 1 - highest_change AS max_opening, 1 - lowest_change <= capacity - 1 - highest_change AS feasible
FROM days JOIN validated_stations USING (station_id) WHERE dq_status = 'VALID'

-- uses: curated_fact
-- Departures, arrivals and net flow per station and UTC day.
WITH v AS (SELECT * FROM curated_fact WHERE dq_status = 'VALID'),
m AS (
  SELECT start_station_id AS station_id, CAST(start_time AS DATE) AS ride_date, 1 AS dep, 0 AS arr FROM v
  UNION ALL SELECT end_station_id, CAST(end_time AS DATE), 0, 1 FROM v
)
SELECT station_id, ride_date, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals, (sum(arr) - sum(dep))::BIGINT AS net_flow
FROM m WHERE station_id IS NOT NULL AND ride_date IS NOT NULL GROUP BY 1, 2

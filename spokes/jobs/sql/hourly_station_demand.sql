-- uses: curated_fact
-- Departures per start station and UTC hour, with each hour's share of the station.
SELECT start_station_id, hour, departures,
  ((departures * 20000 + total) // (2 * total)) / 100.0 AS share_of_station_pct
FROM (SELECT start_station_id, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS departures,
        sum(count(*)) OVER (PARTITION BY start_station_id) AS total
      FROM curated_fact WHERE dq_status = 'VALID' AND start_time IS NOT NULL GROUP BY 1, 2)

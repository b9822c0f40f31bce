-- uses: curated_fact
-- The 20 most used start-to-end routes over VALID fact rows.
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER) AS rank,
  start_station_id, end_station_id, trips, avg_duration_sec
FROM (SELECT start_station_id, end_station_id, count(*) AS trips, avg(duration_sec) AS avg_duration_sec
      FROM curated_fact WHERE dq_status = 'VALID' AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
      GROUP BY 1, 2)
ORDER BY trips DESC, start_station_id, end_station_id LIMIT 20

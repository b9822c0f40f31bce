-- uses: curated_fact, validated_stations
-- Rentals and revenue per UTC day and start-station zone over VALID fact rows.
SELECT CAST(f.start_time AS DATE) AS ride_date, s.city_zone, count(*) AS rentals,
  coalesce(round(sum(CAST(f.price AS DECIMAL(38,10))), 2), 0)::DOUBLE AS revenue
FROM curated_fact f JOIN validated_stations s ON f.start_station_id = s.station_id
WHERE f.dq_status = 'VALID' GROUP BY 1, 2

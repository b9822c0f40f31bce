-- uses: curated_fact, validated_users
-- Per VALID rider: trips, spend, first and last trip, distinct start stations.
SELECT u.user_id, count(f.rental_id) AS trips,
  coalesce(round(sum(CAST(f.price AS DECIMAL(38,10))), 2), 0)::DOUBLE AS total_spend,
  min(f.start_time) AS first_trip, max(f.start_time) AS last_trip, count(DISTINCT f.start_station_id) AS stations
FROM validated_users u LEFT JOIN curated_fact f ON f.user_id = u.user_id AND f.dq_status = 'VALID'
WHERE u.dq_status = 'VALID' GROUP BY u.user_id

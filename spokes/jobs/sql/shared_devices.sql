-- uses: validated_rentals
-- Devices used by three or more distinct riders.
SELECT device_info, count(DISTINCT user_id) AS distinct_users, count(*) AS rentals
FROM validated_rentals WHERE device_info IS NOT NULL AND user_id IS NOT NULL
GROUP BY device_info HAVING count(DISTINCT user_id) >= 3

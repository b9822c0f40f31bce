-- uses: typed_rentals
-- All pairs of rentals on one bike or rider account that ran at the same time.
WITH r AS (SELECT * FROM typed_rentals WHERE rental_id IS NOT NULL AND end_time > start_time), s AS (
  SELECT 'BIKE' AS shared, bike_id AS shared_id, rental_id, start_time, end_time FROM r WHERE bike_id <> ''
  UNION ALL SELECT 'RIDER', user_id, rental_id, start_time, end_time FROM r WHERE user_id <> ''
)
SELECT a.shared, a.shared_id, a.rental_id, b.rental_id AS other_rental_id, date_diff('second', b.start_time, least(a.end_time, b.end_time)) AS overlap_sec
FROM s a JOIN s b ON a.shared = b.shared AND a.shared_id = b.shared_id AND a.end_time > b.start_time
  AND (a.start_time < b.start_time OR a.start_time = b.start_time AND a.rental_id < b.rental_id)

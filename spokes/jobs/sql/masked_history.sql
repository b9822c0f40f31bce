-- uses: rider_history
-- Rider history with e-mail masked for the ANALYST role.
SELECT user_id, '***MASKED***' AS email, city, start_date, end_date, is_current FROM rider_history

-- uses: rider_history
-- Rider history rows visible to the role named after a city.
SELECT * FROM rider_history WHERE city = 'Emberford'

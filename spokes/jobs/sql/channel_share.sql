-- uses: validated_rentals
-- Each raw channel's share of validated rentals.
SELECT channel, rentals, ((rentals * 20000 + total) // (2 * total)) / 100.0 AS share_pct
FROM (SELECT channel, count(*) AS rentals, sum(count(*)) OVER () AS total FROM validated_rentals GROUP BY channel)

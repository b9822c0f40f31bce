-- uses: curated_fact
-- Count, mean and total price per raw channel over VALID fact rows.
SELECT channel, count(*) AS total_rentals,
  round(avg(CAST(price AS DECIMAL(38,10))), 2)::DOUBLE AS avg_rental_revenue,
  round(sum(CAST(price AS DECIMAL(38,10))), 2)::DOUBLE AS total_revenue
FROM curated_fact WHERE dq_status = 'VALID' GROUP BY channel

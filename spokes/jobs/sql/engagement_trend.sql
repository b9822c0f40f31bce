-- uses: curated_fact, validated_users
-- Active and dormant riders at each monthly reporting date from 2025-04-01 to 2026-03-01.
WITH d AS (
  SELECT CAST(x AS DATE) AS report_date FROM generate_series(TIMESTAMP '2025-04-01', TIMESTAMP '2026-03-01', INTERVAL 1 MONTH) g(x)
), act AS (
  SELECT DISTINCT d.report_date, f.user_id FROM d JOIN curated_fact f
    ON f.start_time >= d.report_date - INTERVAL 30 DAY AND f.start_time < d.report_date
  WHERE f.user_id IS NOT NULL
)
SELECT d.report_date,
  (SELECT count(*) FROM act a WHERE a.report_date = d.report_date) AS active_riders,
  (SELECT count(*) FROM validated_users u WHERE u.dq_status = 'VALID' AND u.registration_date < d.report_date
     AND u.user_id NOT IN (SELECT a.user_id FROM act a WHERE a.report_date = d.report_date)) AS dormant_riders
FROM d

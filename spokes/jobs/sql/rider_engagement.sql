-- uses: curated_fact, validated_users
-- Riders active in the 30 days before 2026-03-01 over distinct VALID riders.
SELECT a AS active_count, t AS total_count,
  CASE WHEN t > 0 THEN ((a * 20000 + t) // (2 * t)) / 100.0 END::DOUBLE AS active_rider_engagement_ratio
FROM (SELECT (SELECT count(DISTINCT user_id) FROM curated_fact WHERE start_time >= TIMESTAMP '2026-01-30 00:00:00') AS a,
             (SELECT count(DISTINCT user_id) FROM validated_users WHERE dq_status = 'VALID') AS t)

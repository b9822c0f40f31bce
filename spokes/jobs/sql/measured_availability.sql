-- uses: dock_readings, validated_stations
-- Share of the reported year with bikes and free docks, per station and as the stations' mean.
WITH spans AS (
  SELECT station_id, bikes, docks, greatest(moment, TIMESTAMP '2025-03-01') AS since,
    least(coalesce(lead(moment) OVER (PARTITION BY station_id ORDER BY moment), TIMESTAMP '2026-03-01'), TIMESTAMP '2026-03-01') AS until
  FROM dock_readings WHERE station_id IN (SELECT station_id FROM validated_stations WHERE dq_status = 'VALID')
), held AS (
  SELECT *, date_diff('second', since, until) AS s FROM spans WHERE since < until
), shares AS (
  SELECT station_id, 100 * coalesce(sum(s) FILTER (bikes > 0 AND docks > 0), 0) / sum(s) AS a,
    100 * coalesce(sum(s) FILTER (bikes = 0), 0) / sum(s) AS e, 100 * coalesce(sum(s) FILTER (docks = 0), 0) / sum(s) AS f
  FROM held GROUP BY station_id
)
SELECT station_id, round(a, 2) AS availability_pct, round(e, 2) AS empty_pct, round(f, 2) AS full_pct FROM shares
UNION ALL
SELECT NULL, round(avg(a), 2), round(avg(e), 2), round(avg(f), 2) FROM shares HAVING count(*) > 0

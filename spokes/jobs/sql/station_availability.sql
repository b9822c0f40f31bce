-- uses: curated_fact, validated_stations
-- Share of [2025-03-01, 2026-03-01) each VALID station had 1 to capacity-1 bikes, from trip moves; NULL row is the mean.
WITH w AS (SELECT 1740787200::BIGINT AS w0, 1772323200::BIGINT AS w1, 31536000::BIGINT AS len),
st AS (
  SELECT station_id, capacity, CAST(floor(capacity / 2) AS BIGINT) AS initial
  FROM validated_stations WHERE dq_status = 'VALID' AND capacity IS NOT NULL
), mv AS (
  SELECT start_station_id AS station_id, CAST(epoch(start_time) AS BIGINT) AS t, -1 AS d FROM curated_fact WHERE dq_status = 'VALID'
  UNION ALL
  SELECT end_station_id, CAST(epoch(end_time) AS BIGINT), 1 FROM curated_fact WHERE dq_status = 'VALID'
), net AS (
  SELECT station_id, t, sum(d) AS d FROM mv, w
  WHERE station_id IN (SELECT station_id FROM st) AND t IS NOT NULL AND t >= w.w0 AND t < w.w1
  GROUP BY 1, 2
), seg AS (
  SELECT s.station_id, s.capacity, n.t AS t0,
    s.initial + sum(n.d) OVER (PARTITION BY s.station_id ORDER BY n.t) AS stock,
    coalesce(lead(n.t) OVER (PARTITION BY s.station_id ORDER BY n.t), w.w1) AS t1
  FROM st s JOIN net n USING (station_id), w
  UNION ALL
  SELECT s.station_id, s.capacity, w.w0, s.initial, coalesce((SELECT min(t) FROM net WHERE net.station_id = s.station_id), w.w1)
  FROM st s, w
), per AS (
  SELECT station_id, sum(CASE WHEN stock >= 1 AND stock <= capacity - 1 THEN t1 - t0 ELSE 0 END) AS ok_s FROM seg GROUP BY 1
)
SELECT station_id, ((ok_s * 20000 + len) // (2 * len)) / 100.0 AS availability_pct FROM per, w
UNION ALL
SELECT NULL, ((sum(ok_s) * 20000 + max(len) * count(*)) // (2 * max(len) * count(*))) / 100.0 FROM per, w

-- uses: dock_readings
-- Spells of readings without a bike or without a free dock.
WITH kinds AS (
  SELECT station_id, moment, CASE WHEN bikes = 0 THEN 'EMPTY' WHEN docks = 0 THEN 'FULL' END AS kind, row_number() OVER (PARTITION BY station_id ORDER BY moment) AS nth FROM dock_readings
), runs AS (
  SELECT *, nth - row_number() OVER (PARTITION BY station_id, kind ORDER BY moment) AS run FROM kinds
), spells AS (
  SELECT station_id, kind, min(moment) AS started_at, max(nth) AS last_nth, count(*) AS readings FROM runs WHERE kind IS NOT NULL GROUP BY station_id, kind, run
)
SELECT s.station_id, s.kind, s.started_at, k.moment AS ended_at, s.readings
FROM spells s LEFT JOIN kinds k ON k.station_id = s.station_id AND k.nth = s.last_nth + 1

-- uses: anomaly_catalog, validated_rentals, latest_rental_lines
-- Every rule's hits, and its precision and recall against the source's review flag.
WITH r AS (
  SELECT v.*, CASE l.is_flagged WHEN 'True' THEN true WHEN 'False' THEN false END AS label
  FROM validated_rentals v JOIN latest_rental_lines l ON v.rental_id = l.rental_id
), hits AS (
  SELECT rental_id, rule FROM anomaly_catalog WHERE rental_id IS NOT NULL
  UNION ALL SELECT rental_id, 'ULTRA_SHORT' FROM r WHERE duration_sec < 60
  UNION ALL SELECT rental_id, 'TOO_FAST' FROM r WHERE speed_kmh > 80
  UNION ALL SELECT rental_id, 'STATIONARY' FROM r WHERE distance_km = 0 AND duration_sec > 300
), named AS (
  SELECT unnest(['REPEATED_SHORT_TRIPS', 'GPS_MISMATCH', 'UNREALISTIC_TRIP', 'ZERO_BATTERY_START', 'DEVICE_REUSE', 'OUTSIDE_GEOFENCE', 'ULTRA_SHORT', 'TOO_FAST', 'STATIONARY']) AS rule
), h AS (
  SELECT hits.*, r.label, count(*) OVER (PARTITION BY hits.rental_id) AS met FROM hits JOIN r USING (rental_id)
)
SELECT named.rule, count(h.rental_id) AS hits, count(*) FILTER (WHERE h.met = 1) AS only_hits,
  count(*) FILTER (WHERE h.label) / nullif(CAST(count(h.label) AS DOUBLE), 0) AS precision,
  count(*) FILTER (WHERE h.label) / nullif(CAST((SELECT count(*) FROM r WHERE label) AS DOUBLE), 0) AS recall
FROM named LEFT JOIN h ON named.rule = h.rule GROUP BY 1

-- Validated stations: latest landed row per station id, cleaned and labelled.
WITH ranked AS (
  SELECT *,
    CASE WHEN regexp_full_match(install_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_STRPTIME(install_date, '%Y-%m-%d')::DATE END AS _install,
    row_number() OVER (PARTITION BY station_id ORDER BY
      (CASE WHEN regexp_full_match(install_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_STRPTIME(install_date, '%Y-%m-%d')::DATE END) DESC NULLS LAST,
      _load_timestamp DESC, _metadata_filename DESC, _metadata_file_row_number DESC) AS rn
  FROM raw_stations
), cleaned AS (
  SELECT station_id,
    trim(station_name, ' ') AS station_name,
    round(TRY_CAST(latitude AS DOUBLE), 6) AS latitude,
    round(TRY_CAST(longitude AS DOUBLE), 6) AS longitude,
    CASE WHEN TRY_CAST(round(TRY_CAST(capacity AS DOUBLE)) AS BIGINT) >= 0
         THEN TRY_CAST(round(TRY_CAST(capacity AS DOUBLE)) AS BIGINT) END AS capacity,
    neighborhood,
    upper(trim(city_zone, ' ')) AS city_zone,
    _install AS install_date,
    CASE WHEN lower(status) IN ('active', 'in_service') THEN 'ACTIVE'
         WHEN lower(status) IN ('inactive', 'out_of_service') THEN 'INACTIVE'
         ELSE 'UNKNOWN' END AS status
  FROM ranked WHERE rn = 1
), labelled AS (
  SELECT *, CASE
      WHEN station_id IS NULL THEN 'MISSING_ID'
      WHEN station_name IS NULL THEN 'MISSING_NAME'
      WHEN latitude IS NULL OR longitude IS NULL THEN 'INVALID_GEO'
      WHEN capacity IS NULL THEN 'INVALID_CAPACITY'
      ELSE 'OK' END AS dq_reason
  FROM cleaned
)
SELECT station_id, station_name, latitude, longitude, capacity, neighborhood, city_zone,
  install_date, status,
  CASE WHEN dq_reason = 'OK' THEN 'VALID' ELSE 'INVALID' END AS dq_status,
  dq_reason, TIMESTAMP '@AS_OF_DATE@ 00:00:00' AS validated_at
FROM labelled

-- Every raw categorical value of five columns with its standard code and raw row count.
SELECT 'station_status' AS "column", status AS raw_value,
  CASE WHEN lower(status) IN ('active', 'in_service') THEN 'ACTIVE'
       WHEN lower(status) IN ('inactive', 'out_of_service') THEN 'INACTIVE' ELSE 'UNKNOWN' END AS code,
  count(*) AS rows FROM raw_stations GROUP BY status
UNION ALL
SELECT 'bike_type', bike_type,
  CASE WHEN lower(trim(bike_type, ' ')) IN ('classic', 'regular') THEN 'CLASSIC'
       WHEN lower(trim(bike_type, ' ')) IN ('ebike', 'electric') THEN 'EBIKE' ELSE 'UNKNOWN' END,
  count(*) FROM raw_bikes GROUP BY bike_type
UNION ALL
SELECT 'bike_status', status,
  CASE WHEN lower(status) IN ('available', 'active', 'in_service') THEN 'ACTIVE'
       WHEN lower(status) IN ('inactive', 'out_of_service', 'repair') THEN 'INACTIVE' ELSE 'UNKNOWN' END,
  count(*) FROM raw_bikes GROUP BY status
UNION ALL
SELECT 'gender', gender,
  CASE WHEN lower(gender) IN ('male', 'm') THEN 'MALE' WHEN lower(gender) IN ('female', 'f') THEN 'FEMALE' ELSE 'OTHER' END,
  count(*) FROM raw_users GROUP BY gender
UNION ALL
SELECT 'kyc_status', kyc_status,
  CASE WHEN lower(kyc_status) IN ('verified', 'approved') THEN 'VERIFIED' WHEN lower(kyc_status) = 'pending' THEN 'PENDING'
       WHEN lower(kyc_status) IN ('rejected', 'failed') THEN 'REJECTED' ELSE 'UNKNOWN' END,
  count(*) FROM raw_users GROUP BY kyc_status

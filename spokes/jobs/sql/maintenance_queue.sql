-- uses: validated_bikes
-- VALID bikes with at least one condition flag and their issue count.
SELECT bike_id, low_battery_flag, high_usage_flag, service_overdue_flag, firmware_issue_flag,
  CAST(low_battery_flag + high_usage_flag + service_overdue_flag + firmware_issue_flag AS INTEGER) AS issue_count
FROM validated_bikes WHERE dq_status = 'VALID'
  AND low_battery_flag + high_usage_flag + service_overdue_flag + firmware_issue_flag > 0

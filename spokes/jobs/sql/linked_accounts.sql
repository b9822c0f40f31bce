-- uses: validated_users
-- Groups of accounts that share an e-mail, a phone or a handset, directly or through others.
WITH RECURSIVE keys AS (
  SELECT user_id, 'email' AS kind, email AS value FROM validated_users WHERE user_id IS NOT NULL AND email IS NOT NULL
  UNION SELECT user_id, 'phone', phone FROM validated_users WHERE user_id IS NOT NULL AND phone IS NOT NULL
  UNION SELECT user_id, 'device', device_info FROM raw_rentals
  WHERE user_id IN (SELECT user_id FROM validated_users) AND trim(device_info) <> '' AND NOT starts_with(device_info, 'KT-')
), links AS (
  SELECT DISTINCT a.user_id, b.user_id AS other FROM keys a JOIN keys b USING (kind, value)
), reach AS (
  SELECT user_id, other FROM links
  UNION SELECT r.user_id, l.other FROM reach r JOIN links l ON r.other = l.user_id
)
SELECT user_id, min(other) AS group_id, count(*) AS accounts FROM reach GROUP BY user_id HAVING count(*) > 1

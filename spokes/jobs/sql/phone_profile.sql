-- Each distinct raw phone with its cleaned ten-character form and raw row count.
SELECT phone AS raw_phone,
  CASE WHEN regexp_full_match(phone, '\+?[0-9]+')
       THEN right(coalesce(nullif(ltrim(ltrim(phone, '+'), '0'), ''), '0'), 10) END AS phone,
  count(*) AS rows
FROM raw_users GROUP BY phone

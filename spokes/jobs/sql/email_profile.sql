-- Each distinct raw e-mail with its cleaned form and raw row count.
SELECT email AS raw_email,
  CASE WHEN regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN lower(trim(email, ' ')) END AS email,
  count(*) AS rows
FROM raw_users GROUP BY email

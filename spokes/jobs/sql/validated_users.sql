-- Validated riders: latest landed row per rider id, cleaned, labelled, with age and segment flags.
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_STRPTIME(registration_date, '%Y-%m-%d')::DATE END AS _registered,
    CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_STRPTIME(dob, '%Y-%m-%d')::DATE END AS _dob
  FROM raw_users
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY _registered DESC NULLS LAST,
      _load_timestamp DESC, _metadata_filename DESC, _metadata_file_row_number DESC) AS rn
  FROM parsed
), cleaned AS (
  SELECT user_id,
    trim(customer_name, ' ') AS customer_name,
    _dob AS dob,
    CASE WHEN lower(gender) IN ('male', 'm') THEN 'MALE'
         WHEN lower(gender) IN ('female', 'f') THEN 'FEMALE' ELSE 'OTHER' END AS gender,
    CASE WHEN regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
         THEN lower(trim(email, ' ')) END AS email,
    CASE WHEN regexp_full_match(phone, '\+?[0-9]+')
         THEN right(coalesce(nullif(ltrim(ltrim(phone, '+'), '0'), ''), '0'), 10) END AS phone,
    address, city, state, region,
    CASE WHEN lower(kyc_status) IN ('verified', 'approved') THEN 'VERIFIED'
         WHEN lower(kyc_status) = 'pending' THEN 'PENDING'
         WHEN lower(kyc_status) IN ('rejected', 'failed') THEN 'REJECTED'
         ELSE 'UNKNOWN' END AS kyc_status,
    _registered AS registration_date,
    CASE WHEN is_student IN ('1', 'true') THEN TRUE
         WHEN is_student IN ('0', 'false') THEN FALSE END AS is_student,
    corporate_id,
    CAST(@AS_OF_YEAR@ - year(_dob) AS INTEGER) AS age
  FROM ranked WHERE rn = 1
), labelled AS (
  SELECT *, CASE
      WHEN user_id IS NULL THEN 'MISSING_ID'
      WHEN customer_name IS NULL THEN 'MISSING_NAME'
      WHEN dob IS NULL THEN 'MISSING_DOB'
      WHEN age <= 10 THEN 'INVALID_AGE'
      WHEN email IS NULL THEN 'INVALID_EMAIL'
      WHEN phone IS NULL THEN 'INVALID_PHONE'
      WHEN kyc_status = 'UNKNOWN' THEN 'INVALID_KYC'
      ELSE 'OK' END AS dq_reason
  FROM cleaned
)
SELECT user_id, customer_name, dob, gender, email, phone, address, city, state, region,
  kyc_status, registration_date, is_student, corporate_id, age,
  CASE WHEN dq_reason = 'OK' THEN 'VALID' ELSE 'INVALID' END AS dq_status,
  dq_reason,
  CASE WHEN corporate_id IS NOT NULL AND corporate_id <> '' THEN 1 ELSE 0 END AS corporate_user_flag,
  CASE WHEN is_student THEN 1 ELSE 0 END AS student_flag
FROM labelled

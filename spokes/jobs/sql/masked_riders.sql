-- uses: validated_users
-- Validated riders with contact data masked for the ANALYST role.
SELECT user_id, '***MASKED***' AS email, '***MASKED***' AS phone, '***MASKED***' AS address, city,
  corporate_user_flag, student_flag
FROM validated_users

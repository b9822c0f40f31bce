-- uses: curated_fact, validated_users
-- Rentals, riders and revenue by rider segment.
SELECT CASE WHEN u.student_flag = 1 AND u.corporate_user_flag = 1 THEN 'BOTH' WHEN u.student_flag = 1 THEN 'STUDENT'
            WHEN u.corporate_user_flag = 1 THEN 'CORPORATE' ELSE 'NONE' END AS segment,
  count(*) AS rentals, count(DISTINCT f.user_id) AS riders,
  coalesce(round(sum(CAST(f.price AS DECIMAL(38,10))), 2), 0)::DOUBLE AS revenue
FROM curated_fact f JOIN validated_users u ON f.user_id = u.user_id
WHERE f.dq_status = 'VALID' GROUP BY 1

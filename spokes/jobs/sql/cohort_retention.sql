-- uses: curated_fact
-- Riders per first-trip month and their activity in later months.
WITH t AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', start_time) AS DATE) AS m FROM curated_fact
  WHERE dq_status = 'VALID' AND user_id IS NOT NULL AND start_time IS NOT NULL
), c AS (SELECT user_id, min(m) AS cohort_month FROM t GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, t.m) AS INTEGER) AS month_offset,
  count(*) AS active_riders, sz.cohort_size
FROM t JOIN c USING (user_id) JOIN sz USING (cohort_month) GROUP BY c.cohort_month, month_offset, sz.cohort_size

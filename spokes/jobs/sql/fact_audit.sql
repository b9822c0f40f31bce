-- uses: curated_fact
-- The audit row of a full batch run: the fact's row count.
SELECT 'RENTALS_FINAL' AS table_name, TIMESTAMP '2026-03-01 00:00:00' AS load_time, count(*) AS row_count, 'SUCCESS' AS status
FROM curated_fact

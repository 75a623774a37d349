-- Rows per co-occurring non-null applicant key and raw outside-debt status.
SELECT SK_ID_CURR, CREDIT_ACTIVE, CAST(count(*) AS BIGINT) AS n_rows
FROM bureau
WHERE SK_ID_CURR IS NOT NULL AND CREDIT_ACTIVE IS NOT NULL
GROUP BY SK_ID_CURR, CREDIT_ACTIVE

-- Thirteen outside-debt features per non-null applicant key: nine aggregates and four exact status counts.
SELECT SK_ID_CURR,
       CAST(count(SK_ID_BUREAU) AS BIGINT) AS BUREAU_CNT,
       max(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MAX,
       avg(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_AVG,
       max(CREDIT_DAY_OVERDUE) AS BUREAU_CREDIT_DAY_OVERDUE_MAX,
       coalesce(sum(CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END), 0) AS BUREAU_AMT_CREDIT_SUM_OVERDUE_SUM,
       CAST(coalesce(sum(CNT_CREDIT_PROLONG), 0) AS BIGINT) AS BUREAU_CNT_CREDIT_PROLONG_SUM,
       max(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END) AS BUREAU_AMT_CREDIT_SUM_DEBT_MAX,
       coalesce(sum(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END), 0) AS BUREAU_AMT_CREDIT_SUM_DEBT_SUM,
       coalesce(sum(CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END), 0) AS BUREAU_AMT_CREDIT_SUM_SUM,
       CASE WHEN count(CREDIT_ACTIVE) > 0 THEN CAST(sum(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1 ELSE 0 END) AS BIGINT) END AS BUREAU_ACTIVE_CNT,
       CASE WHEN count(CREDIT_ACTIVE) > 0 THEN CAST(sum(CASE WHEN CREDIT_ACTIVE = 'Bad debt' THEN 1 ELSE 0 END) AS BIGINT) END AS BUREAU_BAD_DEBT_CNT,
       CASE WHEN count(CREDIT_ACTIVE) > 0 THEN CAST(sum(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN 1 ELSE 0 END) AS BIGINT) END AS BUREAU_CLOSED_CNT,
       CASE WHEN count(CREDIT_ACTIVE) > 0 THEN CAST(sum(CASE WHEN CREDIT_ACTIVE = 'Sold' THEN 1 ELSE 0 END) AS BIGINT) END AS BUREAU_SOLD_CNT
FROM bureau
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR

-- Eight amount, term and date aggregates of earlier applications per non-null applicant key.
WITH p AS (
  SELECT *,
         CASE WHEN isnan(AMT_CREDIT) OR isnan(AMT_APPLICATION) OR AMT_APPLICATION = 0 THEN NULL
              ELSE AMT_CREDIT / AMT_APPLICATION END AS r_credit_app,
         CASE WHEN isnan(AMT_ANNUITY) OR isnan(AMT_CREDIT) OR AMT_CREDIT = 0 THEN NULL
              ELSE AMT_ANNUITY / AMT_CREDIT END AS r_annuity_credit,
         CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS credit,
         CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS annuity,
         CASE WHEN isnan(CNT_PAYMENT) THEN NULL ELSE CNT_PAYMENT END AS term
  FROM previous_application
  WHERE SK_ID_CURR IS NOT NULL
)
SELECT SK_ID_CURR,
       CAST(count(SK_ID_PREV) AS BIGINT) AS PREV_APP_CNT,
       coalesce(sum(credit), 0) AS PREV_APP_AMT_CREDIT_SUM,
       max(credit) AS PREV_APP_AMT_CREDIT_MAX,
       avg(r_credit_app) AS PREV_APP_CREDIT_APP_RATIO_AVG,
       avg(r_annuity_credit) AS PREV_APP_ANNUITY_CREDIT_RATIO_AVG,
       avg(term) AS PREV_APP_CNT_PAYMENT_AVG,
       max(DAYS_DECISION) AS PREV_APP_LAST_DAYS_DECISION,
       avg(annuity) AS PREV_APP_ANNUITY_CREDIT_AVG
FROM p
GROUP BY SK_ID_CURR

-- Credit-to-income and annuity-to-income ratio of every labelled application.
SELECT SK_ID_CURR,
       CASE WHEN isnan(AMT_CREDIT) OR isnan(AMT_INCOME_TOTAL) OR AMT_INCOME_TOTAL = 0 THEN NULL
            ELSE AMT_CREDIT / AMT_INCOME_TOTAL END AS CREDIT_TO_INCOME,
       CASE WHEN isnan(AMT_ANNUITY) OR isnan(AMT_INCOME_TOTAL) OR AMT_INCOME_TOTAL = 0 THEN NULL
            ELSE AMT_ANNUITY / AMT_INCOME_TOTAL END AS ANNUITY_TO_INCOME
FROM application_train

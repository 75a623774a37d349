-- Granted-to-asked and annuity-to-granted ratio of every earlier-application row.
SELECT SK_ID_PREV, SK_ID_CURR,
       CASE WHEN isnan(AMT_CREDIT) OR isnan(AMT_APPLICATION) OR AMT_APPLICATION = 0 THEN NULL
            ELSE AMT_CREDIT / AMT_APPLICATION END AS CREDIT_APP_RATIO,
       CASE WHEN isnan(AMT_ANNUITY) OR isnan(AMT_CREDIT) OR AMT_CREDIT = 0 THEN NULL
            ELSE AMT_ANNUITY / AMT_CREDIT END AS ANNUITY_CREDIT_RATIO
FROM previous_application

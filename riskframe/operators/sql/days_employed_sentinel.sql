-- DAYS_EMPLOYED of every labelled application with the not-employed code turned into NULL.
SELECT SK_ID_CURR, nullif(DAYS_EMPLOYED, 365243) AS DAYS_EMPLOYED
FROM application_train

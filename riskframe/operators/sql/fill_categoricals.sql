-- The twelve categoricals of the applications to score, NULL replaced by the missing token.
SELECT SK_ID_CURR,
       coalesce(NAME_CONTRACT_TYPE, '__MISSING__') AS NAME_CONTRACT_TYPE,
       coalesce(CODE_GENDER, '__MISSING__') AS CODE_GENDER,
       coalesce(FLAG_OWN_CAR, '__MISSING__') AS FLAG_OWN_CAR,
       coalesce(FLAG_OWN_REALTY, '__MISSING__') AS FLAG_OWN_REALTY,
       coalesce(NAME_TYPE_SUITE, '__MISSING__') AS NAME_TYPE_SUITE,
       coalesce(NAME_INCOME_TYPE, '__MISSING__') AS NAME_INCOME_TYPE,
       coalesce(NAME_EDUCATION_TYPE, '__MISSING__') AS NAME_EDUCATION_TYPE,
       coalesce(NAME_FAMILY_STATUS, '__MISSING__') AS NAME_FAMILY_STATUS,
       coalesce(NAME_HOUSING_TYPE, '__MISSING__') AS NAME_HOUSING_TYPE,
       coalesce(OCCUPATION_TYPE, '__MISSING__') AS OCCUPATION_TYPE,
       coalesce(WEEKDAY_APPR_PROCESS_START, '__MISSING__') AS WEEKDAY_APPR_PROCESS_START,
       coalesce(ORGANIZATION_TYPE, '__MISSING__') AS ORGANIZATION_TYPE
FROM application_test

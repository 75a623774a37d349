"""Column roles and fixed value lists of the credit preset.

Only this module knows the credit column names; the operators take names as
parameters.
"""

from __future__ import annotations

KEY = "SK_ID_CURR"
LABEL = "TARGET"
MISSING_TOKEN = "__MISSING__"

# Code in DAYS_EMPLOYED that means "not employed".
DAYS_EMPLOYED_SENTINEL = 365243

# The twelve application categoricals, in the order the learner declares them.
CATEGORICALS = (
    "NAME_CONTRACT_TYPE",
    "CODE_GENDER",
    "FLAG_OWN_CAR",
    "FLAG_OWN_REALTY",
    "NAME_TYPE_SUITE",
    "NAME_INCOME_TYPE",
    "NAME_EDUCATION_TYPE",
    "NAME_FAMILY_STATUS",
    "NAME_HOUSING_TYPE",
    "OCCUPATION_TYPE",
    "WEEKDAY_APPR_PROCESS_START",
    "ORGANIZATION_TYPE",
)

# Building measures whose _AVG, _MODE and _MEDI columns are mostly empty.
_SPARSE_MEASURES = (
    "COMMONAREA",
    "NONLIVINGAPARTMENTS",
    "NONLIVINGAREA",
    "LANDAREA",
    "BASEMENTAREA",
    "LIVINGAPARTMENTS",
    "FLOORSMIN",
    "FLOORSMAX",
    "ENTRANCES",
    "YEARS_BUILD",
    "YEARS_BEGINEXPLUATATION",
    "ELEVATORS",
)

# Static drop list of the preset (65 names): sparse building statistics and other
# sparse columns, two near-constant phone flags, one column of each highly
# correlated pair, and columns judged uninformative.
STATIC_DROP = tuple(f"{m}_{s}" for m in _SPARSE_MEASURES for s in ("AVG", "MODE", "MEDI")) + (
    "OWN_CAR_AGE",
    "FONDKAPREMONT_MODE",
    "HOUSETYPE_MODE",
    "WALLSMATERIAL_MODE",
    "EMERGENCYSTATE_MODE",
    "TOTALAREA_MODE",
    "FLAG_MOBIL",
    "FLAG_CONT_MOBILE",
    "OBS_60_CNT_SOCIAL_CIRCLE",
    "LIVINGAREA_MEDI",
    "APARTMENTS_MEDI",
    "AMT_GOODS_PRICE",
    "APARTMENTS_MODE",
    "LIVINGAREA_MODE",
    "REGION_RATING_CLIENT",
    "LIVINGAREA_AVG",
    "CNT_CHILDREN",
    "DEF_60_CNT_SOCIAL_CIRCLE",
    "LIVE_REGION_NOT_WORK_REGION",
    "LIVE_CITY_NOT_WORK_CITY",
    "AMT_REQ_CREDIT_BUREAU_HOUR",
    "AMT_REQ_CREDIT_BUREAU_DAY",
    "AMT_REQ_CREDIT_BUREAU_WEEK",
    "FLAG_EMAIL",
    "FLAG_WORK_PHONE",
    "FLAG_PHONE",
    "HOUR_APPR_PROCESS_START",
    "REG_REGION_NOT_LIVE_REGION",
    "REG_REGION_NOT_WORK_REGION",
)

# Document flags: every column with this prefix is dropped except the one kept.
DOCUMENT_PREFIX = "FLAG_DOCUMENT_"
DOCUMENT_KEEP = "FLAG_DOCUMENT_3"

# Ratios added to applications: (output, dividend, divisor).
INCOME_RATIOS = (
    ("CREDIT_TO_INCOME", "AMT_CREDIT", "AMT_INCOME_TOTAL"),
    ("ANNUITY_TO_INCOME", "AMT_ANNUITY", "AMT_INCOME_TOTAL"),
)

# Ratios added to earlier-application rows: (output, dividend, divisor).
HISTORY_RATIOS = (
    ("CREDIT_APP_RATIO", "AMT_CREDIT", "AMT_APPLICATION"),
    ("ANNUITY_CREDIT_RATIO", "AMT_ANNUITY", "AMT_CREDIT"),
)

# Outside-debt statuses and the feature column that counts each.
BUREAU_STATUS_COLUMNS = (
    ("Active", "BUREAU_ACTIVE_CNT"),
    ("Bad debt", "BUREAU_BAD_DEBT_CNT"),
    ("Closed", "BUREAU_CLOSED_CNT"),
    ("Sold", "BUREAU_SOLD_CNT"),
)

# Decision statuses of earlier applications and the column that counts each.
PREV_STATUS_COLUMNS = (
    ("Approved", "PREV_APP_APPROVED_CNT"),
    ("Refused", "PREV_APP_REFUSED_CNT"),
    ("Canceled", "PREV_APP_CANCELED_CNT"),
    ("Unused offer", "PREV_APP_UNUSED_OFFER_CNT"),
)

# Types of input columns that are not double, in every table that has them; CSV files don't carry types.
TEXT_COLUMNS = CATEGORICALS + (
    "FONDKAPREMONT_MODE", "HOUSETYPE_MODE", "WALLSMATERIAL_MODE", "EMERGENCYSTATE_MODE",
    "CREDIT_ACTIVE", "CREDIT_CURRENCY", "CREDIT_TYPE",
    "NAME_CASH_LOAN_PURPOSE", "NAME_CONTRACT_STATUS", "NAME_PAYMENT_TYPE", "CODE_REJECT_REASON", "NAME_CLIENT_TYPE",
    "CHANNEL_TYPE", "NAME_YIELD_GROUP",
)
INT_COLUMNS = (LABEL, "FLAG_MOBIL", "FLAG_EMP_PHONE", "FLAG_WORK_PHONE", "FLAG_CONT_MOBILE", "FLAG_PHONE", "FLAG_EMAIL")
LONG_COLUMNS = (
    KEY, "CNT_CHILDREN", "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_ID_PUBLISH", "REGION_RATING_CLIENT",
    "REGION_RATING_CLIENT_W_CITY", "HOUR_APPR_PROCESS_START",
    "REG_REGION_NOT_LIVE_REGION", "REG_REGION_NOT_WORK_REGION", "LIVE_REGION_NOT_WORK_REGION",
    "REG_CITY_NOT_LIVE_CITY", "REG_CITY_NOT_WORK_CITY", "LIVE_CITY_NOT_WORK_CITY",
    "SK_ID_BUREAU", "DAYS_CREDIT", "CREDIT_DAY_OVERDUE", "CNT_CREDIT_PROLONG", "DAYS_CREDIT_UPDATE",
    "SK_ID_PREV", "DAYS_DECISION",
)


def column_type(name: str) -> str:
    if name in TEXT_COLUMNS:
        return "string"
    if name in INT_COLUMNS or name.startswith(DOCUMENT_PREFIX):
        return "int"
    return "bigint" if name in LONG_COLUMNS else "double"


# Input tables per mode.
TRAIN_TABLES = ("application_train", "bureau", "previous_application")
PREDICT_TABLES = ("application_test", "bureau", "previous_application")

# Learner defaults of the preset.
GBT_ROUNDS = 1000
GBT_STEP = 0.05
GBT_DEPTH = 6
GBT_PATIENCE = 200
SEED = 42
VALID_FRACTION = 0.2

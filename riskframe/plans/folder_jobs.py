"""Jobs over an input folder: each takes (spark, folder) and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each reads the
Parquet tables it needs from ``folder`` and runs one operator or pipeline over
the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import config
from riskframe.functions.columns import numeric_columns
from riskframe.operators import clean, correlation, exposure, metrics, profile, quality, repair, rollup, selection, split
from riskframe.plans import features
from riskframe.session import scratch_path
from riskframe.sources.tables import TableReader, load_mode, read_table


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ---------------------------------------------------------------- cleaning

def application_column_plan(spark: SparkSession, folder: str) -> DataFrame:
    return clean.column_plan_frame(spark, _table(spark, folder, "application_train"))


def clean_applications(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_applications(_table(spark, folder, "application_train"))


def income_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return clean.income_ratios(_table(spark, folder, "application_train"))


def fill_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    apps = _table(spark, folder, "application_test")
    return clean.fill_categoricals(apps).select(config.KEY, *config.CATEGORICALS)


def days_employed_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Write applications with the sentinel rule applied; return key and the cleaned column."""
    out = clean.sentinel_to_null(_table(spark, folder, "application_train"))
    path = scratch_path(spark, "days_employed_sentinel")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(config.KEY, "DAYS_EMPLOYED")


def drop_document_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Write applications without the dropped document flags; return the kept schema."""
    out = clean.drop_by_prefix(_table(spark, folder, "application_train"))
    path = scratch_path(spark, "drop_document_flags")
    out.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    rows = [(f.name, i, f.dataType.simpleString()) for i, f in enumerate(stored.schema.fields, start=1)]
    return spark.createDataFrame(rows, "column_name string, position int, data_type string")


# ---------------------------------------------------------------- rollups

def bureau_features(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.bureau_features(_table(spark, folder, "bureau"))


def bureau_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.bureau_aggregates(_table(spark, folder, "bureau"))


def bureau_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.status_counts_long(_table(spark, folder, "bureau"), "CREDIT_ACTIVE")


def prev_features(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.prev_features(_table(spark, folder, "previous_application"))


def prev_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.prev_aggregates(_table(spark, folder, "previous_application"))


def prev_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.prev_status_counts(_table(spark, folder, "previous_application"))


def prev_status_rates(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.prev_status_rates(_table(spark, folder, "previous_application"))


def history_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.history_ratios(_table(spark, folder, "previous_application"))


# ---------------------------------------------------------------- feature tables

def build_train_features(spark: SparkSession, folder: str, read: TableReader = read_table) -> DataFrame:
    """The full labelled feature table (key, label, 36 application columns, ratios, 23 history features)."""
    t = load_mode(spark, folder, "train", read)
    return features.feature_table(t["application_train"], t["bureau"], t["previous_application"])


def build_score_features(spark: SparkSession, folder: str, read: TableReader = read_table) -> DataFrame:
    """The full scoring feature table: the training columns without the label."""
    t = load_mode(spark, folder, "predict", read)
    return features.feature_table(t["application_test"], t["bureau"], t["previous_application"], label=None)


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet at ``path``, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)
    return path


def train_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the labelled feature table; return its key, label, ratio and history columns."""
    path = write_table(build_train_features(spark, folder), scratch_path(spark, "train_features"))
    return features.compact_view(spark.read.parquet(path))


def score_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the scoring feature table; return its key, ratio and history columns."""
    path = write_table(build_score_features(spark, folder), scratch_path(spark, "score_features"))
    return features.compact_view(spark.read.parquet(path))


def feature_schema_match(spark: SparkSession, folder: str) -> DataFrame:
    train = build_train_features(spark, folder)
    score = build_score_features(spark, folder)
    rows = features.schema_match_rows(train, score)
    return spark.createDataFrame(
        rows,
        "column_name string, train_position int, score_position int, train_type string, score_type string, ok boolean",
    )


# ---------------------------------------------------------------- profiles



def application_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_profile(_table(spark, folder, "application_train"))


def bureau_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_profile(_table(spark, folder, "bureau"))


def prev_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_profile(_table(spark, folder, "previous_application"))


def feature_table_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_profile(build_train_features(spark, folder))


def train_test_missing_gap(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_gap(_table(spark, folder, "application_train"), _table(spark, folder, "application_test"))


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Population stability of every numeric application column, to-be-scored against labelled rows."""
    train = _table(spark, folder, "application_train")
    test = _table(spark, folder, "application_test")
    cols = [c for c in numeric_columns(train, (config.KEY, config.LABEL)) if c in set(test.columns)]
    return profile.population_stability(train, test, cols)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    names = ("application_train", "application_test", "bureau", "previous_application")
    return profile.table_shapes(spark, {n: _table(spark, folder, n) for n in names})


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return profile.class_balance(_table(spark, folder, "application_train"))


def application_preview(spark: SparkSession, folder: str, show: bool = True) -> DataFrame:
    """The twenty applications with the smallest keys.

    The preview shown (printed) carries every column of those rows; the returned
    frame holds the key, label, categoricals, amounts and external scores.
    """
    rows = profile.preview(_table(spark, folder, "application_train"), config.KEY, 20)
    if show:
        rows.show(20, truncate=False, vertical=True)
    return rows.select(*PREVIEW_COLUMNS)


PREVIEW_COLUMNS = (
    (config.KEY, config.LABEL)
    + config.CATEGORICALS
    + ("AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "DAYS_EMPLOYED")
    + ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3")
)


def status_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.status_level_counts(
        {
            "bureau": (_table(spark, folder, "bureau"), "CREDIT_ACTIVE"),
            "previous_application": (_table(spark, folder, "previous_application"), "NAME_CONTRACT_STATUS"),
        }
    )


def approx_category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_cardinality(_table(spark, folder, "application_train"))


def approx_numeric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_quantiles(_table(spark, folder, "application_train"), exclude=(config.KEY, config.LABEL))


# ---------------------------------------------------------------- correlation and selection

def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    apps = _table(spark, folder, "application_train")
    return correlation.correlation_matrix(apps, numeric_columns(apps))


def correlated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    apps = _table(spark, folder, "application_train")
    return correlation.ranked_pairs(apps, numeric_columns(apps))


def target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    apps = _table(spark, folder, "application_train")
    return correlation.target_correlation(apps, config.LABEL, numeric_columns(apps)).drop("position")


def feature_target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    table = build_train_features(spark, folder)
    return correlation.target_correlation(table, config.LABEL, numeric_columns(table)).drop("position")


def select_by_missing(spark: SparkSession, folder: str) -> DataFrame:
    return selection.select_by_missing(_table(spark, folder, "application_train"))


def select_by_target_corr(spark: SparkSession, folder: str) -> DataFrame:
    return selection.select_by_target_corr(_table(spark, folder, "application_train"))


def select_by_redundancy(spark: SparkSession, folder: str) -> DataFrame:
    return selection.select_by_redundancy(_table(spark, folder, "application_train"))


def select_by_information(spark: SparkSession, folder: str) -> DataFrame:
    return selection.select_by_information(_table(spark, folder, "application_train"))


def feature_selection_report(spark: SparkSession, folder: str) -> DataFrame:
    return selection.selection_report(_table(spark, folder, "application_train"))


def apply_feature_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Run the four rules on the labelled feature table, store the kept columns, return the stored table."""
    table = build_train_features(spark, folder)
    path = scratch_path(spark, "selected_features")
    staged = write_table(table, scratch_path(spark, "train_features"))
    stored = spark.read.parquet(staged)
    report = selection.selection_report(stored)
    write_table(selection.apply_selection(stored, report), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- metrics and split

AUC_BINNED_COLUMNS = ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_BIRTH", "AMT_CREDIT")
EXT_SCORES = ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3")


def column_auc(spark: SparkSession, folder: str) -> DataFrame:
    apps = _table(spark, folder, "application_train")
    return metrics.column_auc(apps, numeric_columns(apps, (config.KEY, config.LABEL)), config.LABEL)


def roc_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.binned_auc(_table(spark, folder, "application_train"), AUC_BINNED_COLUMNS, config.LABEL)


def ext_source_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.score_log_loss(_table(spark, folder, "application_train"), EXT_SCORES, config.LABEL, invert=True)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    apps = _table(spark, folder, "application_train").select(config.KEY, config.LABEL)
    return split.stratified_split(apps).select(config.KEY, config.LABEL, "is_valid")


# ---------------------------------------------------------------- history quality

def _app_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.application_keys([_table(spark, folder, "application_train"), _table(spark, folder, "application_test")])


def history_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    apps = [_table(spark, folder, "application_train"), _table(spark, folder, "application_test")]
    return quality.history_quality_report(_table(spark, folder, "bureau"), _table(spark, folder, "previous_application"), apps)


def orphan_history_keys(spark: SparkSession, folder: str) -> DataFrame:
    keys = _app_keys(spark, folder)
    b = quality.orphan_keys("bureau", _table(spark, folder, "bureau"), keys)
    p = quality.orphan_keys("previous_application", _table(spark, folder, "previous_application"), keys)
    return b.unionByName(p)


def history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    apps = {n: _table(spark, folder, n) for n in ("application_train", "application_test")}
    return quality.history_coverage(apps, _table(spark, folder, "bureau"), _table(spark, folder, "previous_application"))


def bureau_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Store passing and quarantined bureau rows; return the quarantined rows with their reason."""
    base = scratch_path(spark, "bureau_quarantine")
    _, bad = quality.split_quarantine(_table(spark, folder, "bureau"), _app_keys(spark, folder), f"{base}/clean", f"{base}/quarantine")
    return spark.read.parquet(bad)


# ---------------------------------------------------------------- CSV

def bureau_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write bureau as a headed CSV folder (twice, the second replacing the first) and read it back typed."""
    from riskframe.sources import csv

    bureau = _table(spark, folder, "bureau")
    path = scratch_path(spark, "bureau_csv")
    csv.write_csv(bureau, path)
    csv.write_csv(bureau, path)
    return csv.read_csv(spark, path, bureau.schema)


def dataset_load_check(spark: SparkSession, folder: str) -> DataFrame:
    from riskframe.sources.tables import dataset_load_check as check

    return check(spark, folder, "train")


def peak_open_debts(spark: SparkSession, folder: str) -> DataFrame:
    """Most outside debts each applicant had open at once before applying, and the credit at its peak."""
    return exposure.peak_open_debts(_table(spark, folder, "bureau"))


# History table: status column and its levels, day, record id, amount.
HISTORIES = {
    "bureau": ("CREDIT_ACTIVE", quality.BUREAU_LEVELS, "DAYS_CREDIT", "SK_ID_BUREAU", "AMT_CREDIT_SUM"),
    "previous_application": ("NAME_CONTRACT_STATUS", quality.PREV_LEVELS, "DAYS_DECISION", "SK_ID_PREV", "AMT_CREDIT"),
}


def repair_histories(spark: SparkSession, folder: str, out: str) -> TableReader:
    """Write both repaired history tables to ``out``, and removed rows with their reasons beside them.

    Returns a reader that takes histories from ``out`` and other tables from where they are; every feature and model
    job accepts it as ``read``.
    """
    for name, (status, levels, day, _, _) in HISTORIES.items():
        rows = repair.repair_rows(_table(spark, folder, name), status, day, levels)
        checked = spark.read.parquet(write_table(rows, f"{out}/{name}-checked"))
        write_table(checked.where("reason is null").drop("reason", "n_rows"), f"{out}/{name}.parquet")
        write_table(checked.where("reason is not null"), f"{out}/{name}-removed")

    def read_repaired(spark: SparkSession, folder: str, name: str) -> DataFrame:
        return read_table(spark, out if name in HISTORIES else folder, name)

    return read_repaired


def repair_history(spark: SparkSession, folder: str) -> DataFrame:
    """What both history tables hold after their repair."""
    read = repair_histories(spark, folder, scratch_path(spark, "repaired"))
    parts = [
        read(spark, folder, name).select(
            F.lit(name).alias("table_name"), config.KEY, F.col(record).alias("record_id"), F.col(status).alias("status"),
            F.col(day).alias("day"), F.col(amount).alias("amount"),
        )
        for name, (status, _, day, record, amount) in HISTORIES.items()
    ]
    return parts[0].unionByName(parts[1])

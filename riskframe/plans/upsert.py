"""A stored labelled feature table kept current as history rows arrive in batches.

Layout under ``base``:

- ``features/bucket=<b>``: the feature table (key, label, cleaned application
  columns, ratios, history features), hash-bucketed by key;
- ``state_<table>/batch=<id>/bucket=<b>``: per-batch partial aggregates per
  key (sums, counts, maxima), never merged in place;
- ``ledger/batch=<id>``: a marker written last, once a batch is fully merged.

Merging a batch writes its partial aggregates (replacing its own partition, so
a retry is harmless), recomputes the features of the buckets it touches from
all partial aggregates of those buckets, and rewrites only those buckets with
dynamic partition overwrite.  A batch already in the ledger is skipped, so
rerunning a merge changes nothing; a merge interrupted before the ledger write
is simply redone.  History rows of keys with no application never enter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from riskframe import config
from riskframe.functions.columns import nan_to_null, safe_ratio
from riskframe.operators.clean import clean_applications, fill_categoricals
from riskframe.operators.rollup import BUREAU_FEATURE_COLUMNS, PREV_FEATURE_COLUMNS
from riskframe.session import checkpoint_root

KEY = config.KEY
BUCKETS = 64


def _n(df: DataFrame, c: str) -> Column:
    return nan_to_null(c, df.schema[c].dataType)


def _cnt_if(cond: Column) -> Column:
    return F.count_if(cond)


def bureau_partials(b: DataFrame) -> list[Column]:
    s = F.col("CREDIT_ACTIVE")
    return [
        F.count("SK_ID_BUREAU").alias("cnt"),
        F.max(_n(b, "DAYS_CREDIT")).alias("dc_max"),
        F.sum(_n(b, "DAYS_CREDIT").cast("double")).alias("dc_sum"),
        F.count(_n(b, "DAYS_CREDIT")).alias("dc_n"),
        F.max(_n(b, "CREDIT_DAY_OVERDUE")).alias("od_max"),
        F.sum(_n(b, "AMT_CREDIT_SUM_OVERDUE")).alias("ovd_sum"),
        F.sum(_n(b, "CNT_CREDIT_PROLONG")).alias("prol_sum"),
        F.max(_n(b, "AMT_CREDIT_SUM_DEBT")).alias("debt_max"),
        F.sum(_n(b, "AMT_CREDIT_SUM_DEBT")).alias("debt_sum"),
        F.sum(_n(b, "AMT_CREDIT_SUM")).alias("sum_sum"),
        F.count(s).alias("st_n"),
        *[_cnt_if(s == F.lit(v)).alias(f"st_{i}") for i, (v, _) in enumerate(config.BUREAU_STATUS_COLUMNS)],
    ]


BUREAU_MAX = {"dc_max", "od_max", "debt_max"}


def bureau_final() -> list[Column]:
    c = F.col
    exprs = [
        c("cnt").cast("bigint"),
        c("dc_max").cast("bigint"),
        F.try_divide(c("dc_sum"), c("dc_n")).cast("double"),
        c("od_max").cast("bigint"),
        F.coalesce(c("ovd_sum"), F.lit(0)).cast("double"),
        F.coalesce(c("prol_sum"), F.lit(0)).cast("bigint"),
        c("debt_max").cast("double"),
        F.coalesce(c("debt_sum"), F.lit(0)).cast("double"),
        F.coalesce(c("sum_sum"), F.lit(0)).cast("double"),
        *[F.when(c("st_n") > 0, c(f"st_{i}")).cast("bigint") for i in range(len(config.BUREAU_STATUS_COLUMNS))],
    ]
    return [e.alias(n) for e, (n, _) in zip(exprs, BUREAU_FEATURE_COLUMNS)]


def prev_partials(p: DataFrame) -> list[Column]:
    s = F.col("NAME_CONTRACT_STATUS")
    r1 = safe_ratio(F.col("AMT_CREDIT"), F.col("AMT_APPLICATION"))
    r2 = safe_ratio(F.col("AMT_ANNUITY"), F.col("AMT_CREDIT"))
    return [
        F.count("SK_ID_PREV").alias("cnt"),
        F.sum(_n(p, "AMT_CREDIT")).alias("cr_sum"),
        F.max(_n(p, "AMT_CREDIT")).alias("cr_max"),
        F.sum(r1).alias("r1_sum"),
        F.count(r1).alias("r1_n"),
        F.sum(r2).alias("r2_sum"),
        F.count(r2).alias("r2_n"),
        F.sum(_n(p, "CNT_PAYMENT")).alias("pay_sum"),
        F.count(_n(p, "CNT_PAYMENT")).alias("pay_n"),
        F.max(_n(p, "DAYS_DECISION")).alias("dd_max"),
        F.sum(_n(p, "AMT_ANNUITY")).alias("ann_sum"),
        F.count(_n(p, "AMT_ANNUITY")).alias("ann_n"),
        _cnt_if(s == F.lit("Approved")).alias("approved"),
        _cnt_if(s == F.lit("Refused")).alias("refused"),
        _cnt_if(s.isin([v for v, _ in config.PREV_STATUS_COLUMNS])).alias("known"),
    ]


PREV_MAX = {"cr_max", "dd_max"}


def prev_final() -> list[Column]:
    c = F.col
    exprs = [
        c("cnt").cast("bigint"),
        F.coalesce(c("cr_sum"), F.lit(0)).cast("double"),
        c("cr_max").cast("double"),
        F.try_divide(c("r1_sum"), c("r1_n")).cast("double"),
        F.try_divide(c("r2_sum"), c("r2_n")).cast("double"),
        F.try_divide(c("pay_sum"), c("pay_n")).cast("double"),
        c("dd_max").cast("bigint"),
        F.try_divide(c("ann_sum"), c("ann_n")).cast("double"),
        F.try_divide(c("approved"), c("known")).cast("double"),
        F.try_divide(c("refused"), c("known")).cast("double"),
    ]
    return [e.alias(n) for e, (n, _) in zip(exprs, PREV_FEATURE_COLUMNS)]


TABLES = {
    "bureau": (bureau_partials, BUREAU_MAX, bureau_final),
    "previous_application": (prev_partials, PREV_MAX, prev_final),
}


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


@dataclass
class FeatureStore:
    spark: SparkSession
    base: str
    buckets: int = BUCKETS

    def _path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def merged_batches(self) -> set[int]:
        try:
            return {r.batch for r in self.spark.read.parquet(self._path("ledger")).select("batch").distinct().collect()}
        except AnalysisException:
            return set()

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self._path("features")).drop("bucket")

    def _write_partials(self, name: str, rows: DataFrame, batch_id: int, app_keys: DataFrame) -> DataFrame:
        partials_fn, _, _ = TABLES[name]
        part = (
            rows.where(F.col(KEY).isNotNull())
            .groupBy(KEY)
            .agg(*partials_fn(rows))
            .join(app_keys, KEY, "left_semi")
            .withColumn("bucket", bucket_of(F.col(KEY), self.buckets))
            .withColumn("batch", F.lit(batch_id))
        )
        part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch", "bucket").parquet(
            self._path(f"state_{name}")
        )
        return part

    def _history(self, name: str, buckets: DataFrame) -> DataFrame:
        _, maxes, final_fn = TABLES[name]
        state = self.spark.read.parquet(self._path(f"state_{name}")).join(F.broadcast(buckets), "bucket", "left_semi")
        cols = [c for c in state.columns if c not in (KEY, "bucket", "batch")]
        merged = state.groupBy(KEY).agg(*[(F.max(c) if c in maxes else F.sum(c)).alias(c) for c in cols])
        return merged.select(KEY, *final_fn())

    def _rebuild(self, apps: DataFrame, buckets: DataFrame) -> DataFrame:
        """Features of every application in ``buckets``, from the stored partial aggregates."""
        out = apps.join(self._history("bureau", buckets), KEY, "left").join(
            self._history("previous_application", buckets), KEY, "left"
        )
        names = [n for n, _ in BUREAU_FEATURE_COLUMNS] + [n for n, _ in PREV_FEATURE_COLUMNS]
        return out.select(*apps.columns, *names)

    def _mark(self, batch_id: int) -> None:
        self.spark.createDataFrame([(batch_id,)], "batch int").write.mode("overwrite").parquet(
            f"{self._path('ledger')}/batch={batch_id}"
        )

    def initialize(self, applications: DataFrame, bureau: DataFrame, prev: DataFrame, batch_id: int = 0) -> None:
        """Store the feature table over all applications and the first history batches."""
        apps = fill_categoricals(clean_applications(applications)).withColumn("bucket", bucket_of(F.col(KEY), self.buckets))
        keys = apps.select(KEY)
        self._write_partials("bureau", bureau, batch_id, keys)
        self._write_partials("previous_application", prev, batch_id, keys)
        all_buckets = self.spark.range(self.buckets).select(F.col("id").cast("int").alias("bucket"))
        table = self._rebuild(apps, all_buckets)
        table.write.mode("overwrite").partitionBy("bucket").parquet(self._path("features"))
        self._mark(batch_id)

    def merge(self, bureau: DataFrame, prev: DataFrame, batch_id: int) -> bool:
        """Merge one batch of history rows; returns False when the batch was merged before."""
        if batch_id in self.merged_batches():
            return False
        stored = self.spark.read.parquet(self._path("features"))
        keys = stored.select(KEY)
        b = self._write_partials("bureau", bureau, batch_id, keys)
        p = self._write_partials("previous_application", prev, batch_id, keys)
        touched = b.select("bucket").union(p.select("bucket")).distinct()  # at most ``buckets`` rows
        apps = stored.join(F.broadcast(touched), "bucket", "left_semi")
        apps = apps.select(*[c for c in stored.columns if c not in self._history_names()])
        # Materialise (in the shared checkpoint folder) before overwriting the partitions it was read from.
        checkpoint_root(self.spark)
        fresh = self._rebuild(apps, touched).checkpoint()
        fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(
            self._path("features")
        )
        self._mark(batch_id)
        return True

    @staticmethod
    def _history_names() -> set[str]:
        return {n for n, _ in BUREAU_FEATURE_COLUMNS} | {n for n, _ in PREV_FEATURE_COLUMNS}

"""The day on which an applicant had most outside debts open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe import config
from riskframe.functions.columns import nan_to_null


def peak_open_debts(bureau: DataFrame, key: str = config.KEY) -> DataFrame:
    """Per applicant: most debts open on one day up to the application (day 0), the latest such day, and credit at its peak.

    A debt is open from ``DAYS_CREDIT`` to ``DAYS_ENDDATE_FACT``, both included, or to day 0 without an end.  Debts
    without a start, from after day 0 or with an end before their start are never open, but their applicant is listed.
    Repeated rows count each.

    Openings and closings are first added up per applicant and day.  The sweep then sees one row per day at most, even
    for an applicant who owns a large share of the table.
    """
    start, end = F.col("DAYS_CREDIT"), F.floor(nan_to_null(F.col("DAYS_ENDDATE_FACT")))
    amount = F.coalesce(nan_to_null(F.col("AMT_CREDIT_SUM")), F.lit(0.0))
    is_open = F.coalesce((start <= 0) & (F.coalesce(end, F.lit(0)) >= start), F.lit(False))

    def event(day, n, credit):
        return F.struct(day.cast("long").alias("day"), n.cast("long").alias("n"), credit.alias("credit"))

    today = event(F.lit(0), F.lit(0), F.lit(0.0))
    opened = F.when(is_open, event(start, F.lit(1), amount)).otherwise(today)
    closed = F.when(is_open & (end < 0), event(end + 1, F.lit(-1), -amount)).otherwise(today)
    events = bureau.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.inline(F.array(opened, closed, today)))
    days = events.groupBy("key", "day").agg(F.sum("n").alias("n"), F.sum("credit").alias("credit"))
    order = Window.partitionBy("key").orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    states = days.select(
        "key", (F.lead("day", 1, 1).over(order) - 1).alias("last_day"), F.sum("n").over(so_far).alias("open"), F.sum("credit").over(so_far).alias("credit")
    )
    worst = F.max(F.struct("open", "last_day"))
    return states.groupBy("key").agg(worst.alias("worst"), F.max_by("open", "last_day").alias("now"), F.max(F.when(F.col("open") > 0, F.col("credit"))).alias("credit")).select(
        F.col("key").alias(key), F.col("worst.open").alias("max_open"), F.when(F.col("worst.open") > 0, F.col("worst.last_day")).alias("peak_day"),
        F.col("now").alias("open_at_application"), F.greatest(F.coalesce("credit", F.lit(0.0)), F.lit(0.0)).alias("max_open_credit"),
    )

"""Outputs that are replaced safely: each version has its own folder, and an entry written last makes it the current one.

A job that stops half-way leaves the earlier version current and readable.  Replaced versions stay until they are cleaned
up by hand.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _latest(spark: SparkSession, base: str) -> tuple[int, str | None]:
    try:
        entries = spark.read.schema("number long, folder string").parquet(f"{base}/published")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    number, folder = entries.agg(F.max("number"), F.max_by("folder", "number")).first()
    return number or 0, folder and f"{base}/{folder}"


def current(spark: SparkSession, base: str) -> str | None:
    """Folder of the current version under ``base``, or None if nothing was published there."""
    return _latest(spark, base)[1]


def add(base: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a new folder beside the current version, which stays current."""
    folder = f"{base}/version-{uuid.uuid4().hex[:12]}"
    write(folder)
    return folder


def publish(spark: SparkSession, base: str, folder: str) -> str:
    """Make a complete folder the current version."""
    entry = (_latest(spark, base)[0] + 1, folder.rsplit("/", 1)[1])
    spark.createDataFrame([entry], "number long, folder string").coalesce(1).write.mode("append").parquet(f"{base}/published")
    return folder


def replace(spark: SparkSession, base: str, write: Callable[[str], object]) -> str:
    """Write a new version and make it the current one."""
    return publish(spark, base, add(base, write))

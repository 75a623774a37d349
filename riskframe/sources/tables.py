"""Load the input tables of a mode from a folder.

Tables are Parquet, one ``<name>.parquet`` file or folder per table, or headed
CSV, one ``<name>.csv`` each (``read=read_csv_table``), under any
Hadoop-compatible URI.  A missing table is reported together with every other
missing table in one error, so that a user fixes the input set in one go.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import config
from riskframe.sources.csv import read_csv_text

TableReader = Callable[[SparkSession, str, str], DataFrame]


class MissingTablesError(FileNotFoundError):
    """Raised when one or more required input tables are absent."""

    def __init__(self, folder: str, missing: list[str]):
        self.folder = folder
        self.missing = list(missing)
        super().__init__(f"missing input tables in {folder}: {', '.join(self.missing)}")


class MissingLabelError(ValueError):
    """Raised when a training table has no label column."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_csv_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A headed CSV table with the types of its Parquet form; empty fields are missing, any other text stays as it is.

    A value that its column's type can't hold raises an error when it is read.
    """
    raw = read_csv_text(spark, f"{folder.rstrip('/')}/{name}.csv")
    return raw.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).cast(config.column_type(c)).alias(c) for c in raw.columns])


def load_tables(
    spark: SparkSession, folder: str, names: tuple[str, ...] | list[str], read: TableReader = read_table
) -> dict[str, DataFrame]:
    """Read every named table; fail once, naming all that are missing."""
    found: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name in names:
        try:
            found[name] = read(spark, folder, name)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                missing.append(name)
            else:
                raise
    if missing:
        raise MissingTablesError(folder, missing)
    return found


def require_label(df: DataFrame, label: str = config.LABEL, table: str = "application_train") -> None:
    if label not in df.columns:
        raise MissingLabelError(f"{table} has no {label} column")


def load_mode(spark: SparkSession, folder: str, mode: str, read: TableReader = read_table) -> dict[str, DataFrame]:
    """Load the tables of ``mode`` ('train' or 'predict') and check the label in train mode."""
    if mode == "train":
        tables = load_tables(spark, folder, config.TRAIN_TABLES, read)
        require_label(tables["application_train"])
    elif mode == "predict":
        tables = load_tables(spark, folder, config.PREDICT_TABLES, read)
    else:
        raise ValueError(f"unknown mode {mode!r}; expected 'train' or 'predict'")
    return tables


def dataset_load_check(spark: SparkSession, folder: str, mode: str = "train") -> DataFrame:
    """One row per table of the mode: table_name and n_rows (all rows, repeats and null keys included).

    Fails naming every missing table, and in train mode when the label is absent.
    The counts run as one Spark job over a union of per-table counts.
    """
    tables = load_mode(spark, folder, mode)
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Headed CSV folders: lossless write, read back by header name with declared types, validated ingest.

Writing keeps white space and quotes any value that needs it, so text with
commas, quotes, line breaks, leading or trailing spaces and non-ASCII letters
survives; NULL is written as an unquoted empty field and the empty string as a
quoted one (""), so the two stay apart.  Reading takes every field as text, binds columns by their header name
(never by position) and casts to the declared type.  Quoted fields may span
lines; large files are still read by many tasks (``sources.csv_records``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.sources.csv_records import csv_records

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An unquoted empty field is NULL; a quoted empty field ("") is the empty string.
    # The null marker is a control character that real text does not hold.
    "nullValue": "\u0001",
    "emptyValue": "",
    "inferSchema": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a headed CSV folder at ``path``, replacing earlier output."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return path


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text, named by the header row of the first file."""
    names = spark.read.options(**READ_OPTIONS).csv(path).columns
    schema = ", ".join(f"`{i}` string" for i in range(len(names)))
    options = {k: v for k, v in READ_OPTIONS.items() if k not in ("header", "inferSchema", "encoding")}
    fields = csv_records(spark, path).select(F.from_csv("record", schema, options).alias("row"))
    return fields.select(*[F.col(f"row.`{i}`").alias(name) for i, name in enumerate(names)])


def read_csv(spark: SparkSession, path: str, schema: T.StructType, strict: bool = True, nan_as_null: bool = False) -> DataFrame:
    """Read a headed CSV folder and cast each declared column, found by header name, to its type.

    Declared columns absent from the header raise an error.  With ``strict``
    an unparseable value raises; otherwise it becomes NULL.  With
    ``nan_as_null`` NaN in a floating column is folded into NULL.
    """
    raw = read_csv_text(spark, path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns: {', '.join(missing)}")
    return raw.select(*[_typed(f, strict, nan_as_null) for f in schema.fields])


def _typed(f: T.StructField, strict: bool, nan_as_null: bool = True):
    c = F.col(f"`{f.name}`")
    v = c.cast(f.dataType) if strict else c.try_cast(f.dataType)
    if nan_as_null and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
        v = F.nanvl(v, F.lit(None).cast(f.dataType))
    return v.alias(f.name)


def ingest_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    key: str,
    label: str | None,
    table_path: str,
    quarantine_path: str,
) -> tuple[DataFrame, DataFrame]:
    """Load a headed CSV folder into a typed table; rows failing key or label checks go to quarantine.

    Checks, first failure wins: 'null_key' (key missing), 'bad_key' (key not
    parseable), 'duplicate_key' (key shared with another row), 'bad_label'
    (label not 0 or 1).  Passing rows are written with every declared column;
    both outputs replace earlier ones.  The duplicate check counts keys with a
    window partitioned by key, so each task sees one key's rows.
    """
    raw = read_csv_text(spark, path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns: {', '.join(missing)}")
    names = [f.name for f in schema.fields]
    rows = raw.select(F.col(f"`{key}`").alias("_key_text"), *[_typed(f, strict=False) for f in schema.fields])
    n_key = F.count(F.lit(1)).over(Window.partitionBy(F.col(key)))
    key_text = F.col("_key_text")
    reason = (
        F.when(key_text.isNull() | (F.trim(key_text) == ""), "null_key")
        .when(F.col(key).isNull(), "bad_key")
        .when(n_key > 1, "duplicate_key")
    )
    if label:
        reason = reason.when(F.col(label).isNull() | ~F.col(label).isin(0, 1), "bad_label")
    checked = rows.withColumn("reason", reason).persist()
    try:
        checked.where(F.col("reason").isNull()).select(*names).write.mode("overwrite").parquet(table_path)
        checked.where(F.col("reason").isNotNull()).select(*names, "reason").write.mode("overwrite").parquet(quarantine_path)
    finally:
        checked.unpersist()
    return spark.read.parquet(table_path), spark.read.parquet(quarantine_path)

"""Ordered target statistics: categories as default rates that never use a row's own label.

Training rows stand in one random order, which depends only on a seed and the
keys.  A row's category becomes the smoothed default rate of the training rows
of that category before it; validation rows and new applications use all
training rows.  The order is cut into stretches of about ``STRETCH_ROWS`` rows.
Counts per category and stretch give what lies before a stretch, and a window
inside the stretch does the rest, so no task holds a whole category, however
common it is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe import config
from riskframe.operators.joins import join_lookups

STRETCH_ROWS = 20_000
PRIOR = 0.5
VALID = "is_valid"


def _value(defaults: Column, seen: Column) -> Column:
    return (defaults + F.lit(PRIOR)) / (seen + 1)


def _level(column: str) -> Column:
    """A categorical's exact text; a missing one is a level of its own."""
    return F.coalesce(F.col(column).cast("string"), F.lit(config.MISSING_TOKEN))


def _levels(columns: Sequence[str], held: Sequence[str]) -> Column:
    """One (column_name, level) pair per categorical, whose text stands in the column of ``held`` at its place."""
    return F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), _level(h).alias("level")) for c, h in zip(columns, held, strict=True)]))


def ordered_statistics(
    split: DataFrame,
    columns: Sequence[str] = config.CATEGORICALS,
    key: str = config.KEY,
    label: str = config.LABEL,
    seed: int = config.SEED,
) -> DataFrame:
    """Key, ``column_name``, ``is_valid``, ``position``, ``n_seen`` and ``value`` for every row of ``split`` and categorical.

    ``split`` has a boolean ``is_valid``; only other rows have a position and lend their labels.  A missing label counts
    as no default.
    """
    stretches = max(1, split.count() // STRETCH_ROWS)
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed + 1), F.col(key)), 11)
    held = [f"level {i}" for i in range(len(columns))]
    rows = split.select(
        F.col(key).alias("key"), VALID, F.when(~F.col(VALID), 1).otherwise(0).alias("counts"),
        F.when(~F.col(VALID) & (F.col(label) == 1), 1).otherwise(0).alias("defaults"),
        drawn.alias("drawn"), F.floor(drawn / 2.0**53 * stretches).alias("stretch"), *[F.col(c).alias(h) for c, h in zip(columns, held, strict=True)],
    )
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)  # over one row per stretch
    starts = rows.groupBy("stretch").agg(F.sum("counts").alias("n")).select("stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("stretch").orderBy("drawn", "key").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(starts, "stretch").withColumn("position", F.when(~F.col(VALID), F.col("start") + F.sum("counts").over(within)))
    long = placed.select("key", VALID, "counts", "defaults", "stretch", "position", _levels(columns, held))
    level = Window.partitionBy("column_name", "level")
    earlier = level.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    cells = long.groupBy("column_name", "level", "stretch").agg(F.sum("counts").alias("n"), F.sum("defaults").alias("d"))
    cells = cells.select(
        "column_name", "level", "stretch", F.sum("n").over(level).alias("n_all"), F.sum("d").over(level).alias("d_all"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"), F.coalesce(F.sum("d").over(earlier), F.lit(0)).alias("d_before"),
    )
    inside = Window.partitionBy("column_name", "level", "stretch").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)

    def seen(part: str, name: str) -> Column:
        return F.when(F.col(VALID), F.col(f"{part}_all")).otherwise(F.col(f"{part}_before") + F.coalesce(F.sum(name).over(inside), F.lit(0)))

    counted = long.join(cells, ["column_name", "level", "stretch"]).withColumns({"n_seen": seen("n", "counts"), "d_seen": seen("d", "defaults")})
    return counted.select(F.col("key").alias(key), "column_name", VALID, "position", "n_seen", _value(F.col("d_seen"), F.col("n_seen")).alias("value"))


def level_statistics(train: DataFrame, columns: Sequence[str] = config.CATEGORICALS, label: str = config.LABEL) -> DataFrame:
    """``column_name``, ``level``, its training rows ``n``, their defaults ``d`` and ``value``: what new applications get."""
    long = train.select((F.col(label) == 1).cast("long").alias("default"), _levels(columns, columns))
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("default"), F.lit(0)).alias("d"))
    return counts.withColumn("value", _value(F.col("d"), F.col("n")))


@dataclass
class CategoryEncoding:
    columns: tuple[str, ...]
    levels: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str], label: str, path: str) -> "CategoryEncoding":
        """Write each level's final statistics to ``path`` and encode with them."""
        level_statistics(train, columns, label).write.parquet(path)
        return cls.load(train.sparkSession, path, columns)

    @classmethod
    def load(cls, spark: SparkSession, path: str, columns: Sequence[str]) -> "CategoryEncoding":
        return cls(tuple(columns), spark.read.parquet(path))

    def save(self, path: str) -> None:
        self.levels.write.mode("overwrite").parquet(path)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each categorical by the value of its level, 0.5 for a level unseen in training; column order kept."""
        if not self.columns:
            return df
        named = [self.levels.where(F.col("column_name") == c).select(F.col("level").alias(f"level of {c}"), F.col("value").alias(f"value of {c}"))
                 for c in self.columns]
        conditions = [_level(c) == F.col(f"level of {c}") for c in self.columns]
        out = join_lookups(df, named, conditions, self.levels)
        values = {c: F.coalesce(f"value of {c}", F.lit(PRIOR)) for c in self.columns}
        return out.select(*[values[c].alias(c) if c in values else F.col(c) for c in df.columns])

    def ordered(self, train: DataFrame, key: str, label: str, seed: int) -> DataFrame:
        """Training rows with each categorical replaced by its ordered statistic."""
        if not self.columns:
            return train
        long = ordered_statistics(train.withColumn(VALID, F.lit(False)), self.columns, key, label, seed)
        wide = long.groupBy(key).agg(*[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(c) for c in self.columns])
        return train.drop(*self.columns).join(wide, key).select(*train.columns)

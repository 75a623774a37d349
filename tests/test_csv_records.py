"""Quoted CSV read in blocks of any size, against the rows that were written."""

from __future__ import annotations

import random

import pytest

from riskframe.session import scratch_path
from riskframe.sources.csv import read_csv_text, write_csv


@pytest.fixture
def block_size(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}

    def resize(size: int) -> None:
        for n, value in zip(names, (size, 1), strict=True):
            spark.conf.set(n, str(value))

    yield resize
    for n, value in before.items():
        spark.conf.set(n, value)


@pytest.mark.parametrize("size", [7, 64, 1000, 1 << 20])
def test_rows_do_not_depend_on_blocks(spark, block_size, size):
    draw = random.Random(6)
    texts = ["plain", 'a "word"', "two\nlines", '"\n"', "\n\n\n", "ä, ß", "", None, " edge ", '""', "x" * 90, "end\r", "cr\r\nlf", "1"]
    rows = [(str(i), draw.choice(texts), draw.choice(texts)) for i in range(60 if size < 64 else 400)]
    path = scratch_path(spark, "quoted-csv")
    write_csv(spark.createDataFrame(rows, "id string, `some text` string, other string").coalesce(2), path)
    block_size(size)
    got = read_csv_text(spark, path)
    assert got.columns == ["id", "some text", "other"]
    assert sorted(map(tuple, got.collect()), key=lambda r: int(r[0])) == rows


def test_one_large_file_is_read_by_many_tasks(spark, block_size):
    path = scratch_path(spark, "large-csv")
    write_csv(spark.range(5000).selectExpr("id", "'line\nbreak' as t").coalesce(1), path)
    block_size(10_000)
    got = read_csv_text(spark, path)
    assert got.where("t = 'line\nbreak'").count() == 5000
    assert spark.read.text(path, lineSep="\n").rdd.getNumPartitions() > 5

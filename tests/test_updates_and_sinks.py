"""Upserting the re-download, refreshing touched days only, and table writers."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile
from swelter.sources import schemas
from swelter.sources.readers import read_table
from swelter.sources.sinks import write_extract, write_table

T0 = dt.datetime(2024, 7, 1, 12, 54)


def test_write_table_rerun_replaces(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    df = spark.createDataFrame([(2019, "A", 1), (2020, "B", 2)], "year int, station string, v int")
    write_table(df, path, partition_by=("year",), sort_within=("station",))
    write_table(df, path, partition_by=("year",), sort_within=("station",))
    back = read_table(spark, path)
    assert back.count() == 2
    assert dict(back.dtypes)["year"] == "int"
    write_table(df.where("year = 2020"), path, partition_by=("year",), sort_within=("station",))
    assert [r.year for r in read_table(spark, path).collect()] == [2020]


def test_extract_parts_in_name_order_hold_every_row_in_key_order(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/x"
    df = spark.createDataFrame([(i % 7, i) for i in range(500)], "k int, v int").repartition(5)
    write_extract(df, path, ("k", "v"))
    rows = []
    for name in sorted(glob.glob(f"{path}/part-*")):
        with open(name) as fh:
            lines = fh.read().splitlines()
        if lines:
            assert lines[0] == "k,v"
            rows += lines[1:]
    assert rows == [f"{k},{v}" for k, v in sorted((i % 7, i) for i in range(500))]

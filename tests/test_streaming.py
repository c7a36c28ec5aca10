"""Streams fed in several arrival batches, stopped and restarted, equal the batch jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from frames import frame_diff
from swelter.operators import extremes
from swelter.operators.hourly import clean_hourly
from swelter.operators.readings import harmonise, ingest_feed, quarantine_feed
from swelter.sources.readers import read_raw
from swelter.streaming.report_stream import QUARANTINE_SCHEMA, ReportStream, run_quarantine_stream


def arrival_files(spark, folder: str, parts: int) -> tuple[str, list]:
    """Split the reports into ``parts`` groups by arrival time; one Parquet file each."""
    obs = read_raw(spark, folder, "observations").toPandas()
    obs = obs.sort_values(["received_at", "station", "valid"], kind="stable").reset_index(drop=True)
    chunks = [obs.iloc[len(obs) * i // parts : len(obs) * (i + 1) // parts] for i in range(parts)]
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    frames = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(staging, f"part-{i:03d}")
        spark.createDataFrame(chunk, read_raw(spark, folder, "observations").schema).coalesce(1).write.parquet(path)
        frames.append(path)
    return staging, frames


def land(spark, src: str, landing: str, i: int) -> None:
    """One arrival: the group's file appears in the landing folder."""
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(landing)


def test_report_stream_resumes_and_matches_batch(spark, small_dir, scratch):
    staging, parts = arrival_files(spark, small_dir, 4)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landing"
    legacy = read_raw(spark, small_dir, "legacy_observations")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    for i in (0, 1):
        land(spark, parts[i], landing, i)
    ReportStream(spark, landing, legacy, root).run(max_files_per_trigger=1)
    # stopped; more reports arrive (late ones included); a new run resumes
    for i in (2, 3):
        land(spark, parts[i], landing, i)
    stream = ReportStream(spark, landing, legacy, root)
    stream.run(max_files_per_trigger=1)

    batch = clean_hourly(harmonise(ingest_feed(read_raw(spark, small_dir, "observations")), legacy))
    assert frame_diff(stream.hourly().toPandas(), batch.toPandas()) is None
    assert frame_diff(stream.exceedance().toPandas(), extremes.exceedance_days(batch).toPandas()) is None
    hot = extremes.hot_days(batch).select("station", "date")
    first = batch.where(F.col("hi") >= 90).groupBy("station", "date").agg(F.min("hour").alias("first_alert_hour"))
    assert frame_diff(stream.alerts().toPandas(), hot.join(first, ["station", "date"]).toPandas()) is None

    # replaying the same batch leaves the tables unchanged
    before = stream.hourly().toPandas()
    stream.process_batch(spark.read.parquet(parts[3]), 99)
    assert frame_diff(stream.hourly().toPandas(), before) is None


def test_quarantine_stream_writes_each_row_once(spark, small_dir):
    staging, parts = arrival_files(spark, small_dir, 3)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landing"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table, progress = out + "/table", out + "/_progress"
    land(spark, parts[0], landing, 0)
    run_quarantine_stream(spark, landing, table, progress, max_files_per_trigger=1)
    run_quarantine_stream(spark, landing, table, progress, max_files_per_trigger=1)  # restart, nothing new
    for i in (1, 2):
        land(spark, parts[i], landing, i)
    run_quarantine_stream(spark, landing, table, progress, max_files_per_trigger=1)
    got = spark.read.schema(QUARANTINE_SCHEMA).parquet(table).toPandas()
    want = quarantine_feed(read_raw(spark, small_dir, "observations")).toPandas()
    assert frame_diff(got, want) is None

"""Tables by station-day: what an update writes, what a stop leaves behind, and files that come and go."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import types as T

from frames import frame_diff
from swelter.operators.hourly import clean_hourly
from swelter.operators.readings import FEED, harmonise, ingest_feed
from swelter.plans import stream_jobs
from swelter.plans.warehouse import StationWarehouse, warehouse_for
from swelter.sources import day_tables, schemas
from swelter.sources.day_tables import DayTables
from swelter.sources.readers import read_raw
from swelter.streaming.report_stream import ReportStream

LAYOUT = T.StructType().add("station", "string").add("date", "date").add("v", "integer").add("year", "integer")


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def files_below(folder):
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_newest_part_of_each_station_day_counts(spark, monkeypatch):
    monkeypatch.setattr(day_tables, "MOST_PARTS", 3)
    tables, expected = DayTables(spark, new_folder(), {"t": LAYOUT}), {}
    assert tables.read("t").count() == 0
    for step in range(9):
        days = {("AB"[i % 2], dt.date(2019 + i % 3, 1, 1 + i)) for i in range(step % 4, 12, 1 + step % 5)}
        rows = [(s, d, step, d.year) for s, d in days if (d.day + step) % 4]  # some days lose all rows
        if step == 5:
            days, rows = days | {(None, None)}, [*rows, (None, None, step, None)]
        expected = {k: v for k, v in expected.items() if k not in days} | {(s, d): (s, d, v, y) for s, d, v, y in rows}
        state = tables.state()
        before, reader = files_below(tables.root), tables.read("t")
        seen = sorted(map(str, reader.collect()))
        tables.change(state, "t", spark.createDataFrame(rows, LAYOUT), tables.write_days(spark.createDataFrame(list(days), "station string, date date")))
        tables.publish(state)
        assert before.items() <= files_below(tables.root).items() and sorted(map(str, reader.collect())) == seen
        assert sorted(map(str, (tuple(r) for r in tables.read("t").collect()))) == sorted(map(str, expected.values()))
        assert len(tables.state()["tables"]["t"]) <= 6
    listed = [name for p in tables.state()["tables"]["t"] for name in (p["part"], p.get("days", "none"))]
    assert tables.unlisted_parts() and not any(p in folder for folder in tables.unlisted_parts() for p in listed)


class Stopped(Exception):
    pass


def stop_before_write(monkeypatch, nth):
    """Lets ``nth`` parts be written and stops before the next step of that kind."""
    left, write = [nth], DayTables.write_part

    def counted(self, *args):
        if not left[0]:
            raise Stopped
        left[0] -= 1
        return write(self, *args)

    monkeypatch.setattr(DayTables, "write_part", counted)


def test_a_stopped_batch_leaves_the_tables_and_a_restart_completes_them(spark, small_dir, monkeypatch):
    observations, legacy = (read_raw(spark, small_dir, name) for name in ("observations", "legacy_observations"))
    late = observations.where("received_at >= '2015-01-01'")
    stream = ReportStream(spark, "unused", legacy, new_folder())
    stream.seed()
    stream.process_batch(observations.where("received_at < '2015-01-01'"), 0)
    before = stream.hourly().toPandas()
    for nth in range(4):
        with monkeypatch.context() as patch:
            stop_before_write(patch, nth)
            with pytest.raises(Stopped):
                stream.process_batch(late, 1)
        assert frame_diff(stream.hourly().toPandas(), before) is None
    stream.process_batch(late, 1)
    expected = clean_hourly(harmonise(ingest_feed(observations), legacy)).toPandas()
    assert frame_diff(stream.hourly().toPandas(), expected) is None


def csv_lines(station, day, temps):
    return "station,valid,tmpf,dwpf,relh,feel,received_at\n" + "".join(
        f"{station},2018-07-{day:02d}T{h:02d}:54:00,{t},60,,,2018-08-01T00:00:00\n" for h, t in enumerate(temps)
    )


def copied(spark, small_dir, folder, files=2):
    """The raw tables under ``folder``, the observations in several files."""
    for name in schemas.RAW_TABLES:
        rows = read_raw(spark, small_dir, name)
        (rows.repartition(files) if name == "observations" else rows).write.parquet(f"{folder}/{name}.parquet")


def test_a_new_file_updates_tables_and_streams(spark, small_dir):
    folder = new_folder() + "/tables"
    copied(spark, small_dir, folder)
    stream_jobs.stream_clean_hourly(spark, folder)
    stream_jobs.stream_quarantine_bad_readings(spark, folder)
    wh = warehouse_for(spark, folder)
    assert warehouse_for(spark, folder) is wh
    before, kept = wh.hourly().count(), files_below(wh.kept_dir)
    day = dt.datetime(2019, 7, 1, 12, 54)
    one = [("NEW", day, "80", "70", None, None, day), ("NEW", day, "junk", "70", None, None, day)]
    spark.createDataFrame(one, schemas.OBSERVATIONS).write.mode("append").parquet(f"{folder}/observations.parquet")
    now = warehouse_for(spark, folder)
    assert now is not wh and now.hourly().count() == before + 1 and wh.hourly().count() == before
    assert stream_jobs.stream_clean_hourly(spark, folder).count() == before + 1
    assert stream_jobs.stream_quarantine_bad_readings(spark, folder).where("station = 'NEW'").count() == 1
    new = {p for p in files_below(wh.kept_dir) if p not in kept and "/rows/" in p}
    assert kept.items() <= files_below(wh.kept_dir).items()
    assert sum(spark.read.parquet(p).count() for p in new) < 30


def test_received_before_hides_later_reports(spark, small_dir):
    cutoff = dt.datetime(2019, 7, 31)
    feed = read_raw(spark, small_dir, "observations").where("received_at < '2019-07-31'")
    expected = clean_hourly(harmonise(ingest_feed(feed), read_raw(spark, small_dir, "legacy_observations")))
    wh = StationWarehouse(spark, small_dir, new_folder(), received_before=cutoff)
    assert frame_diff(wh.hourly().toPandas(), expected.toPandas()) is None
    assert wh.readings().where(f"source = '{FEED}'").count() == feed.count()


def test_new_hours_change_only_their_own_offsets(spark, small_dir):
    folder = new_folder() + "/tables"
    copied(spark, small_dir, folder)
    old = warehouse_for(spark, folder)
    before = old.offset_cells().count()
    target, source = old.pairs().where("target_station <> source_station").select("target_station", "source_station").first()
    at = [dt.datetime(1951, 3, 7, h, 30) for h in (4, 5)]
    reports = [(s, t, temp, "40", None, None, t) for t in at for s, temp in ((target, "62.5"), (source, "60"))]
    spark.createDataFrame(reports, schemas.OBSERVATIONS).write.mode("append").parquet(f"{folder}/observations.parquet")
    now = warehouse_for(spark, folder)
    cells, state = now.offset_cells(), now.state()
    newest = now.tables.read_parts("offsets", [state["tables"]["offsets"][-1]["part"]])
    assert len(state["tables"]["offsets"]) == 2 and newest.count() < before / 10
    fresh = StationWarehouse(spark, folder, new_folder())
    assert frame_diff(cells.toPandas(), fresh.offset_cells().toPandas()) is None


def test_readings_are_dealt_out_once_for_each_table(spark, small_dir, monkeypatch):
    shuffles, write = [], DayTables.write_part

    def seen(self, rows, order=()):
        part = write(self, rows, order)
        shuffles.append(rows._jdf.queryExecution().executedPlan().toString().count("Exchange") + ("lot" not in rows.columns))
        return part

    monkeypatch.setattr(DayTables, "write_part", seen)
    hourly = StationWarehouse(spark, small_dir, new_folder()).hourly()
    # Typed, deduplicated and hourly rows; writing by year takes a shuffle unless they lie in lots.
    assert shuffles[:3] == [1, 1, 1]
    observations, legacy = (read_raw(spark, small_dir, name) for name in ("observations", "legacy_observations"))
    assert frame_diff(hourly.toPandas(), clean_hourly(harmonise(ingest_feed(observations), legacy)).toPandas()) is None

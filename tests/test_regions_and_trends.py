"""Heat waves, trend tests, confidence bands, corrected and combined histories against plain calculations."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
import tempfile

import numpy as np
import pytest

from frames import frame_diff
from swelter.operators import  stations
from swelter.plans import heat_jobs, pair_jobs, refresh, stream_jobs
from swelter.plans.warehouse import warehouse_for
from swelter.sources import schemas
from swelter.sources.readers import read_raw

DAY = dt.date(2020, 6, 1)


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def store(rows):
    path = new_folder() + "/t"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def km(a, b):
    (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (a, b))
    return 6371 * math.acos(min(1, math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s)))


def test_near_neighbours_weigh_more(spark):
    rows = [(1, "T", DAY, 5, 80.0, 60.0), (2, "T", DAY, 5, 90.0, 70.0), (2, "T", DAY, 6, 91.3, 70.1)]
    estimated = spark.createDataFrame(rows, "pair_id bigint, target_station string, date date, hour int, temp double, dew double")
    weights = spark.createDataFrame([(1, 0.03), (2, 0.01)], "pair_id bigint, weight double")
    found = {r["hour"]: r for r in stations.combined_estimate(estimated, weights).collect()}
    assert (found[5]["temp"], found[5]["dew"], found[5]["n_sources"]) == pytest.approx((82.5, 62.5, 2))
    assert (found[6]["temp"], found[6]["dew"], found[6]["n_sources"]) == (91.3, 70.1, 1)


def test_estimate_of_a_lone_neighbour_equals_the_pair_estimate(spark, mid_dir):
    found = pair_jobs.neighbourhood_estimate(spark, mid_dir).where("n_sources = 1")
    near = heat_jobs.neighbour_candidates(spark, mid_dir)
    wh = warehouse_for(spark, mid_dir)
    rows = [(i, r["target_station"], r["source_station"], None, None, None) for i, r in enumerate(near.collect())]
    pairs = spark.createDataFrame(rows, schemas.STATION_PAIRS)
    bias = stations.diurnal_bias(stations.paired_diff(stations.paired_rows(wh.hourly(), pairs, len(rows))))
    plain = stations.estimate(wh.hourly(), pairs, bias, len(rows)).select(*found.columns[:-1])
    assert found.count() > 0 and found.drop("n_sources").exceptAll(plain).isEmpty()


def write_tables(spark, source, folder, change):
    for name in schemas.RAW_TABLES:
        change(name, read_raw(spark, source, name)).write.parquet(f"{folder}/{name}.parquet")


def test_figures_as_of_a_day_equal_those_of_the_reports_then(spark, small_dir):
    folder = new_folder()
    write_tables(spark, small_dir, folder, lambda name, rows: rows.where("received_at < '2019-07-31'") if name == "observations" else rows)
    found = refresh.published_figures_as_of(spark, small_dir)
    then = refresh.published_heat_series(spark, folder).drop("fitted").withColumnRenamed("value", "published_value")
    assert frame_diff(found.where("published_value IS NOT NULL").drop("current_value").toPandas(), then.toPandas()) is None
    now = refresh.published_heat_series(spark, small_dir).drop("fitted").withColumnRenamed("value", "current_value")
    assert frame_diff(found.where("current_value IS NOT NULL").drop("published_value").toPandas(), now.toPandas()) is None


def test_each_station_file_has_one_header_and_rows_in_order(spark, small_dir):
    rows = heat_jobs.since_date_extract(spark, small_dir)
    files = {f.removeprefix("file:") for f in rows.inputFiles()}
    read = 0
    for name in files:
        with open(name) as text:
            header, *lines = text.read().splitlines()
        assert header.split(",") == rows.columns
        keys = [(line.split(",")[1], int(line.split(",")[5])) for line in lines]
        assert keys == sorted(keys) and len({line.split(",")[0] for line in lines}) == 1
        read += len(lines)
    assert read == rows.count() and len(files) == rows.select("station").distinct().count()


def test_every_job_runs_on_tables_without_rows(spark, small_dir):
    folder = new_folder()
    write_tables(spark, small_dir, folder, lambda name, rows: rows.limit(0))
    jobs = [*refresh.TABLES, *refresh.PUBLISHED, *refresh.REPORTS]
    jobs += [stream_jobs.stream_clean_hourly, stream_jobs.stream_exceedance_days, stream_jobs.stream_hot_day_alerts, stream_jobs.stream_quarantine_bad_readings]
    assert {job.__name__: job(spark, folder).count() for job in jobs} == {job.__name__: 0 for job in jobs}

"""Ingest, harmonise, quarantine and deduplicate readings on literal rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from swelter.operators import readings as R
from swelter.sources import schemas

T0 = dt.datetime(2019, 7, 1, 12, 54)
A1 = dt.datetime(2019, 7, 1, 13, 0)
A2 = dt.datetime(2019, 7, 1, 14, 0)


def feed(spark, rows):
    return spark.createDataFrame(rows, schemas.OBSERVATIONS)


def legacy(spark, rows):
    return spark.createDataFrame(rows, schemas.LEGACY_OBSERVATIONS)


def test_ingest_keeps_every_row(spark):
    obs = feed(spark, [("Q1", T0, "84.02", "M", "M", None, A1), ("Q1", T0, "84.02", "M", "M", None, A1)])
    out = R.ingest_feed(obs).collect()
    assert len(out) == 2
    assert out[0].temp_f == 84.02 and out[0].dew_f is None


def test_harmonise_normalises_station_codes(spark):
    old = legacy(spark, [(" q0003 ", T0, "80.1", "70.2", "72"), ("Q0003", T0, "M", "70.2", "72")])
    out = R.harmonise(R.ingest_feed(feed(spark, [])), old).collect()
    assert {r.station for r in out} == {"Q0003"}
    assert {r.source for r in out} == {"legacy"}
    assert all(r.received_at is None and r.feel_f is None for r in out)


def test_dedupe_precedence(spark):
    obs = feed(
        spark,
        [
            ("Q1", T0, "71", "60", None, None, A1),  # feed, earliest arrival
            ("Q1", T0, "69", "60", None, None, A2),  # feed, later arrival
            ("Q2", T0, "75", "61", None, None, A1),  # equal arrival: lowest temp wins
            ("Q2", T0, "74", "62", None, None, A1),
            ("Q3", T0, "M", "60", None, None, A1),  # unusable, earlier: never wins
            ("Q3", T0, "77", "60", None, None, A2),
            ("Q4", T0, "80", "70", None, None, A1),  # feed loses to the old layout
            ("Q5", T0, "M", "M", None, None, A1),  # no usable row at all
        ],
    )
    old = legacy(spark, [("Q4", T0, "70.5", "60.5", "50"), ("q4", T0, "70.7", "60.5", "50")])
    out = {r.station: r for r in R.dedupe(R.harmonise(R.ingest_feed(obs), old)).collect()}
    assert set(out) == {"Q1", "Q2", "Q3", "Q4"}
    assert out["Q1"].temp_f == 71.0
    assert out["Q2"].temp_f == 74.0
    assert out["Q3"].temp_f == 77.0
    assert (out["Q4"].temp_f, out["Q4"].source) == (70.5, "legacy")


def test_dedupe_ignores_partitioning(spark, small_dir):
    from swelter.sources.readers import read_raw

    readings = R.harmonise(
        R.ingest_feed(read_raw(spark, small_dir, "observations")), read_raw(spark, small_dir, "legacy_observations")
    )
    a = R.dedupe(readings)
    b = R.dedupe(readings.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quarantine_keeps_raw_text(spark):
    obs = feed(spark, [("Q1", T0, "84.0.1", " N/A", None, None, A1), ("Q1", T0, "M ", "", None, None, A1)])
    out = R.quarantine_feed(obs).collect()
    assert sorted((r.column_name, r.raw_value) for r in out) == [("dwpf", " N/A"), ("tmpf", "84.0.1")]
    old = legacy(spark, [(" q7", T0, "T", "50", "1")])
    row = R.quarantine_legacy(old).first()
    assert (row.source_table, row.station, row.column_name, row.raw_value) == ("legacy_observations", "Q7", "temperature", "T")


def test_legacy_conflicts(spark):
    obs = feed(spark, [("Q1", T0, "71", "60", None, None, A1), ("Q2", T0, "70", "60", None, None, A1)])
    old = legacy(spark, [("Q1", T0, "70", "60", "1"), ("Q2", T0, "70", "60", "1")])
    out = R.legacy_conflicts(R.harmonise(R.ingest_feed(obs), old)).collect()
    assert [(r.station, r.legacy_temp, r.feed_temp) for r in out] == [("Q1", 70.0, 71.0)]

"""Pair operators: offset, estimate, overlay, gap fill on literal and small data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from swelter.operators import stations as S
from swelter.plans.warehouse import StationWarehouse
from swelter.sources import schemas

D = dt.date


def hourly(spark, rows):
    """(station, date, hour, temp, dew, rh, hi) -> hourly layout."""
    df = spark.createDataFrame(rows, "station string, date date, hour int, temp double, dew double, rh double, hi double")
    return df.select(
        "station",
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        "hour",
        "temp",
        "dew",
        "rh",
        "hi",
        F.lit(1).cast("bigint").alias("n_obs"),
    )


def pairs(spark, rows):
    return spark.createDataFrame(rows, schemas.STATION_PAIRS)


def test_estimating_a_station_from_itself_keeps_temp_and_dew(spark, small_dir):
    wh = StationWarehouse(spark, small_dir, f"{spark.sparkContext.getCheckpointDir()}/wh-self")
    h = wh.hourly()
    p = pairs(spark, [(1, "Q0000", "Q0000", None, None, dt.datetime(2024, 1, 1))])
    bias = S.diurnal_bias(S.paired_diff(S.paired_rows(h, p, 1)))
    assert bias.where((F.col("temp_diff") != 0) | (F.col("dew_diff") != 0)).count() == 0
    est = S.estimate(h, p, bias, 1).select("date", "hour", "temp", "dew")
    obs = h.where(F.col("station") == "Q0000").select("date", "hour", "temp", "dew")
    assert est.exceptAll(obs).count() == 0 and obs.exceptAll(est).count() == 0


def test_training_bounds_and_offsets(spark):
    h = hourly(
        spark,
        [
            ("T", D(2019, 7, 1), 5, 80.0, 70.0, 70.0, 84.0),
            ("S", D(2019, 7, 1), 5, 78.0, 69.0, 72.0, 80.0),
            ("T", D(2019, 7, 2), 5, 82.0, 70.0, 70.0, 86.0),
            ("S", D(2019, 7, 2), 5, 79.0, 69.0, 72.0, 81.0),
            ("S", D(2019, 8, 1), 5, 79.0, 69.0, 72.0, 81.0),  # no offset for August
            ("S", D(2018, 7, 9), 5, 70.0, 60.0, 70.0, 70.0),
        ],
    )
    p = pairs(spark, [(1, "T", "S", D(2019, 7, 2), None, dt.datetime(2024, 1, 1))])
    diff = S.paired_diff(S.paired_rows(h, p, 1)).collect()
    assert [(r.date, r.temp_diff) for r in diff] == [(D(2019, 7, 2), 3.0)]
    bias = S.diurnal_bias(S.paired_diff(S.paired_rows(h, p, 1)))
    est = {r.date: r for r in S.estimate(h, p, bias, 1).collect()}
    assert set(est) == {D(2019, 7, 1), D(2019, 7, 2), D(2018, 7, 9)}
    assert est[D(2018, 7, 9)].temp == 73.0 and est[D(2018, 7, 9)].dew == 61.0
    assert est[D(2018, 7, 9)].target_station == "T"


def test_overlay_merges_only_exact_copies(spark):
    cols = S.HISTORY_COLUMNS
    base = (1, D(2019, 7, 1), 2019, 7, 1, 5)
    est = spark.createDataFrame(
        [base + (80.0, 70.0, 60.0, 82.0), (1, D(2019, 7, 1), 2019, 7, 1, 6, 80.0, 70.0, None, None),
         (1, D(2019, 7, 1), 2019, 7, 1, 7, 80.0, 70.0, 60.0, 82.0)],
        "pair_id bigint, date date, year int, month int, day int, hour int, temp double, dew double, rh double, hi double",
    )
    obs = spark.createDataFrame(
        [base + (80.0, 70.0, 60.0, 82.0), (1, D(2019, 7, 1), 2019, 7, 1, 6, 80.0, 70.0, None, None),
         (1, D(2019, 7, 1), 2019, 7, 1, 7, 81.0, 70.0, 60.0, 82.0)],
        est.schema,
    )
    out = S.overlay(est, obs).select(*cols).collect()
    assert sorted(r.hour for r in out) == [5, 6, 7, 7]


def test_gap_filled_prefers_observations(spark):
    schema = "pair_id bigint, date date, year int, month int, day int, hour int, temp double, dew double, rh double, hi double"
    est = spark.createDataFrame(
        [(1, D(2019, 7, 1), 2019, 7, 1, 5, 1.0, 1.0, 1.0, 1.0), (1, D(2019, 7, 1), 2019, 7, 1, 6, 1.0, 1.0, None, None)],
        schema,
    )
    obs = spark.createDataFrame(
        [(1, D(2019, 7, 1), 2019, 7, 1, 5, 2.0, 2.0, 2.0, 2.0), (1, D(2019, 7, 1), 2019, 7, 1, 7, 3.0, 3.0, 3.0, 3.0)],
        schema,
    )
    got = {r.hour: (r.temp, r.origin) for r in S.gap_filled(est, obs).collect()}
    assert got == {5: (2.0, "observed"), 6: (1.0, "estimated"), 7: (3.0, "observed")}


def test_pair_validation_flags(spark):
    h = hourly(spark, [("A", D(2019, 7, 1), 5, 80.0, 70.0, 70.0, 84.0), ("B", D(2019, 7, 1), 5, 80.0, 70.0, 70.0, 84.0)])
    st = spark.createDataFrame([("A", "a", "N", 0.0, 0.0, None, None, "UTC")], schemas.STATIONS)
    p = pairs(
        spark,
        [
            (10, "A", "B", None, None, dt.datetime(2024, 1, 1)),
            (20, "A", "B", None, None, dt.datetime(2024, 1, 2)),
            (30, "A", "A", None, None, dt.datetime(2024, 1, 3)),
            (40, "Z", "A", None, None, dt.datetime(2024, 1, 4)),
        ],
    )
    out = {r.pair_id: r for r in S.pair_validation(p, st, h, S.paired_rows(h, p, 4)).collect()}
    assert out[10].duplicate_of == 20 and out[20].duplicate_of == 10
    assert out[10].source_known is False and out[10].usable is False
    assert out[30].same_station is True and out[30].paired_hours == 1 and out[30].usable is False
    assert out[40].target_known is False and out[40].target_hours == 0


def test_offset_stability_summarises_yearly_offsets(spark):
    h = hourly(
        spark,
        [
            # July 12:00 in three years: target minus source is 1, 3 and (2 + 4) / 2 = 3
            ("T", D(2001, 7, 1), 12, 81.0, 60.0, 50.0, 80.0),
            ("S", D(2001, 7, 1), 12, 80.0, 60.0, 50.0, 80.0),
            ("T", D(2002, 7, 1), 12, 83.0, 61.0, 50.0, 80.0),
            ("S", D(2002, 7, 1), 12, 80.0, 60.0, 50.0, 80.0),
            ("T", D(2003, 7, 1), 12, 82.0, 60.0, 50.0, 80.0),
            ("S", D(2003, 7, 1), 12, 80.0, 60.0, 50.0, 80.0),
            ("T", D(2003, 7, 2), 12, 84.0, 60.0, 50.0, 80.0),
            ("S", D(2003, 7, 2), 12, 80.0, 60.0, 50.0, 80.0),
            # a cell seen in one year only has no spread
            ("T", D(2001, 8, 1), 0, 70.0, 60.0, 50.0, 80.0),
            ("S", D(2001, 8, 1), 0, 71.0, 60.0, 50.0, 80.0),
        ],
    )
    p = pairs(spark, [(1, "T", "S", None, None, dt.datetime(2020, 1, 1))])
    out = {(r.month, r.hour): r for r in S.offset_stability(S.offset_cells(S.paired_diff(S.paired_rows(h, p, 1)))).collect()}
    july = out[(7, 12)]
    assert (july.n_years, july.n_hours, july.temp_min, july.temp_max) == (3, 4, 1.0, 3.0)
    assert abs(july.temp_mean - 7.0 / 3.0) < 1e-12
    assert abs(july.temp_sd - (4.0 / 3.0) ** 0.5) < 1e-12
    assert (july.dew_min, july.dew_max) == (0.0, 1.0)
    august = out[(8, 0)]
    assert (august.n_years, august.temp_mean, august.temp_sd) == (1, -1.0, None)


def test_combined_history_keeps_the_estimate_where_it_is_stored(spark, small_dir):
    wh = StationWarehouse(spark, small_dir, f"{spark.sparkContext.getCheckpointDir()}/wh-overlay")
    est, obs, combined = wh.estimate(), wh.target_obs(), wh.overlay()
    assert est.inputFiles() and set(est.inputFiles()) < set(combined.inputFiles())
    plain = est.select(*S.HISTORY_COLUMNS).unionByName(obs.select(*S.HISTORY_COLUMNS)).distinct()
    assert combined.exceptAll(plain).isEmpty() and plain.exceptAll(combined).isEmpty()


def test_estimate_knows_the_hours_in_which_its_target_was_observed(spark, small_dir):
    wh = StationWarehouse(spark, small_dir, f"{spark.sparkContext.getCheckpointDir()}/wh-observed")
    est, obs = wh.estimate(), wh.target_obs()
    met = est.join(obs.select("pair_id", "date", "hour"), ["pair_id", "date", "hour"], "left_semi")
    assert 0 < met.count() == est.where("observed").count() < est.count() and met.where("NOT observed").isEmpty()
    unmarked = est.drop("observed")
    for job in (S.gap_filled, S.overlay):
        assert job(est, obs).exceptAll(job(unmarked, obs)).isEmpty() and job(unmarked, obs).exceptAll(job(est, obs)).isEmpty()


def test_reports_on_combined_histories_store_no_estimate(spark, small_dir):
    wh = StationWarehouse(spark, small_dir, f"{spark.sparkContext.getCheckpointDir()}/wh-derived")
    hours, est, met = wh.combined_hours(), wh.estimated_hours(), wh.estimated_observed_hours()
    assert not any("origin=" in name for df in (hours, est, met) for name in df.inputFiles())
    columns = met.drop("observed").columns
    for made, stored in ((hours, wh.overlay()), (est, wh.estimate()), (met.select(*columns), wh.estimate().where("observed").select(*columns))):
        assert made.count() > 0 and made.exceptAll(stored).isEmpty() and stored.exceptAll(made).isEmpty()
    assert wh.combined_hours().inputFiles() == wh.overlay().inputFiles()

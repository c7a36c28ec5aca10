"""Hourly means and heat statistics on literal rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from swelter.operators import extremes
from swelter.operators.hourly import clean_hourly
from swelter.operators.readings import harmonise, ingest_feed
from swelter.sources import schemas


def readings(spark, rows):
    obs = spark.createDataFrame(rows, schemas.OBSERVATIONS)
    old = spark.createDataFrame([], schemas.LEGACY_OBSERVATIONS)
    return harmonise(ingest_feed(obs), old)


def ts(h, m=54, day=1):
    return dt.datetime(2019, 7, day, h, m)


def test_hour_with_a_reading_lacking_humidity_is_dropped(spark):
    arr = dt.datetime(2019, 8, 1)
    rows = [
        ("Q1", ts(10, 10), "80", "70", None, None, arr),
        ("Q1", ts(10, 54), "82", "70", None, None, arr),
        ("Q1", ts(11, 54), "70", "72", None, None, arr),  # dew above temperature
        ("Q1", ts(12, 0), "70", "60", None, None, arr),
        ("Q1", ts(12, 54), "70", "72", None, None, arr),  # spoils hour 12 as well
        ("Q1", ts(13, 54), "M", "60", None, None, arr),  # sentinel: no reading at all
    ]
    out = {r.hour: r for r in clean_hourly(readings(spark, rows)).collect()}
    assert set(out) == {10}
    assert out[10].temp == 81.0 and out[10].n_obs == 2
    assert (out[10].year, out[10].month, out[10].day) == (2019, 7, 1)


def hourly_frame(spark, rows):
    """(station, date, hour, hi) -> hourly layout."""
    df = spark.createDataFrame(rows, "station string, date date, hour int, hi double")
    return df.select(
        "station", "date", F.year("date").alias("year"), F.month("date").alias("month"), "hour", "hi"
    )


D = dt.date


def test_exceedance_days_and_hours(spark):
    h = hourly_frame(
        spark,
        [
            ("Q1", D(2019, 7, 1), 12, 91.0),
            ("Q1", D(2019, 7, 1), 13, 101.0),
            ("Q1", D(2019, 7, 2), 13, 80.0),
            ("Q1", D(2020, 7, 2), 13, 79.0),
        ],
    )
    days = {(r.year, r.threshold): r.days for r in extremes.exceedance_days(h).collect()}
    assert days == {(2019, 80): 2, (2019, 90): 1, (2019, 100): 1}
    hours = {(r.year, r.threshold): r.hours for r in extremes.exceedance_hours(h).collect()}
    assert hours == {(2019, 80): 3, (2019, 90): 2, (2019, 100): 1}


def test_days_never_increase_with_threshold_and_hours_cover_days(spark, small_dir):
    from swelter.plans.warehouse import StationWarehouse

    wh = StationWarehouse(spark, small_dir, f"{spark.sparkContext.getCheckpointDir()}/wh-extremes")
    hourly = wh.hourly()
    days = extremes.exceedance_days(hourly).toPandas()
    piv = days.pivot_table(index=["station", "year"], columns="threshold", values="days", fill_value=0)
    ks = sorted(piv.columns)
    for a, b in zip(ks, ks[1:]):
        assert (piv[a] >= piv[b]).all()
    hours = extremes.exceedance_hours(hourly).toPandas()
    both = days.merge(hours, on=["station", "year", "threshold"], how="left")
    assert (both.hours >= both.days).all()


def test_all_day_above_strict_and_lenient(spark):
    h = hourly_frame(spark, [("P", D(2019, 7, 1), 0, 81.0), ("P", D(2019, 7, 1), 1, None), ("P", D(2019, 7, 2), 0, 85.0)])
    lenient = extremes.all_day_above(h).collect()
    strict = extremes.all_day_above(h, strict=True).collect()
    assert [r.days for r in lenient] == [2]
    assert [r.days for r in strict] == [1]


def test_day_streaks(spark):
    days = spark.createDataFrame(
        [("Q1", D(2019, 7, d)) for d in (1, 2, 3, 5, 7, 8)] + [("Q2", D(2019, 12, 31)), ("Q2", D(2020, 1, 1))],
        "station string, date date",
    )
    got = sorted((r.station, r.start_date.day, r.length_days) for r in extremes.day_streaks(days).collect())
    assert got == [("Q1", 1, 3), ("Q1", 5, 1), ("Q1", 7, 2), ("Q2", 31, 2)]


def test_month_mean_trend_needs_both_months(spark):
    h = hourly_frame(
        spark,
        [("Q1", D(2019, 7, 1), 0, 80.0), ("Q1", D(2019, 7, 2), 0, 90.0), ("Q1", D(2019, 8, 1), 0, 70.0), ("Q1", D(2020, 7, 1), 0, 99.0)],
    )
    out = extremes.month_mean_trend(h).collect()
    assert [(r.year, r.july_mean_hi, r.august_mean_hi) for r in out] == [(2019, 85.0, 70.0)]


def test_top_stations_ties_by_code(spark):
    md = spark.createDataFrame(
        [("Q2", 90, 5.0, 3), ("Q1", 90, 5.0, 2), ("Q3", 90, 7.0, 1), ("Q4", 100, 9.0, 1)],
        "station string, threshold int, mean_days double, n_years bigint",
    )
    got = [(r.rank, r.station) for r in extremes.top_stations(md, n=2).collect()]
    assert got == [(1, "Q3"), (2, "Q1")]


def test_stretch_frequency_splits_runs_by_period_and_keeps_empty_periods(spark):
    never_cool = 85.0
    rows = [
        # earlier period: one single-day run in 2000
        ("Q1", D(2000, 7, 1), 3, never_cool),
        # recent period (last 2 years 2002-2003): a three-day run and a single day
        ("Q1", D(2003, 7, 1), 3, never_cool),
        ("Q1", D(2003, 7, 2), 3, never_cool),
        ("Q1", D(2003, 7, 3), 3, never_cool),
        ("Q1", D(2003, 7, 9), 3, never_cool),
        ("Q1", D(2003, 7, 10), 3, 70.0),  # cools below the line: not a never-cool day
        # a station with rows but no never-cool day at all
        ("Q2", D(2003, 7, 1), 3, 60.0),
    ]
    out = {
        (r.station, r.period): r
        for r in extremes.stretch_frequency(hourly_frame(spark, rows), recent_years=2).collect()
    }
    assert set(out) == {("Q1", "recent"), ("Q1", "earlier"), ("Q2", "recent"), ("Q2", "earlier")}
    recent, earlier = out[("Q1", "recent")], out[("Q1", "earlier")]
    assert (recent.n_years, recent.n_stretches, recent.n_multi_day, recent.longest_days) == (2, 2, 1, 3)
    assert recent.stretches_per_year == 1.0
    assert (earlier.n_years, earlier.n_stretches, earlier.n_multi_day, earlier.longest_days) == (2, 1, 0, 1)
    q2 = out[("Q2", "recent")]
    assert (q2.n_years, q2.n_stretches, q2.longest_days) == (1, 0, 0)
    assert out[("Q2", "earlier")].n_years == 0 and out[("Q2", "earlier")].stretches_per_year is None


def test_threshold_sweep_counts_each_whole_degree_and_keeps_zeros(spark):
    rows = [
        ("Q1", D(2019, 7, 1), 15, 90.0),  # exactly on a threshold
        ("Q1", D(2019, 7, 2), 15, 89.99),  # just under 90
        ("Q1", D(2019, 7, 3), 15, 130.0),  # above the top threshold
        ("Q1", D(2019, 7, 4), 15, 60.0),  # below every threshold
        ("Q1", D(2019, 7, 5), 15, None),  # no heat index at all
    ]
    out = {r.threshold: r for r in extremes.threshold_sweep(hourly_frame(spark, rows), 80, 110).collect()}
    assert sorted(out) == list(range(80, 111))
    assert {r.n_days for r in out.values()} == {5}
    assert [out[k].days for k in (80, 89, 90, 91, 110)] == [3, 3, 2, 1, 1]


def test_offset_minutes_parses_signed_offsets(spark):
    texts = ["UTC-05:00", "UTC+05:30", "UTC", " UTC-7 ", "UTC+14:00", "EST", "UTC-5:3"]
    df = spark.createDataFrame([(t,) for t in texts], "utc_offset string")
    got = [r.m for r in df.select(extremes.offset_minutes().alias("m")).collect()]
    assert got == [-300, 330, 0, -420, 840, None, None]


def test_local_day_extremes_moves_evening_hours_to_the_local_day(spark):
    rows = [
        ("Q1", D(2019, 7, 2), 2, 95.0),  # 21:00 local on July 1 at UTC-05:00
        ("Q1", D(2019, 7, 2), 5, 85.0),  # 00:00 local on July 2
        ("Q1", D(2019, 7, 2), 20, 99.0),
        ("Q2", D(2019, 7, 2), 2, 70.0),  # station without a known offset keeps its UTC day
    ]
    offsets = spark.createDataFrame([("Q1", -300)], "station string, offset_minutes int")
    out = {(r.station, r.local_date): r for r in extremes.local_day_extremes(hourly_frame(spark, rows), offsets).collect()}
    assert set(out) == {("Q1", D(2019, 7, 1)), ("Q1", D(2019, 7, 2)), ("Q2", D(2019, 7, 2))}
    first = out[("Q1", D(2019, 7, 1))]
    assert (first.max_hi, first.n_hours, first.offset_minutes) == (95.0, 1, -300)
    second = out[("Q1", D(2019, 7, 2))]
    assert (second.min_hi, second.max_hi, second.n_hours) == (85.0, 99.0, 2)
    assert out[("Q2", D(2019, 7, 2))].offset_minutes is None


def test_local_day_extremes_east_of_greenwich_moves_late_hours_forward(spark):
    rows = [("Q1", D(2019, 12, 31), 20, 50.0), ("Q1", D(2019, 12, 31), 10, 40.0)]
    offsets = spark.createDataFrame([("Q1", 330)], "station string, offset_minutes int")
    out = {r.local_date: r for r in extremes.local_day_extremes(hourly_frame(spark, rows), offsets).collect()}
    assert out[D(2020, 1, 1)].year == 2020 and out[D(2020, 1, 1)].max_hi == 50.0
    assert out[D(2019, 12, 31)].max_hi == 40.0

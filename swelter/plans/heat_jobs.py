"""Extreme-heat reports over the clean hourly table of every station."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swelter.operators import checks, extremes, heat_waves, neighbours, summaries
from swelter.operators.joins import broadcast_if_bounded, row_bound
from swelter.operators.trend import trend_smooth as smooth
from swelter.plans.warehouse import warehouse_for
from swelter.sources.sinks import write_extract, write_extract_per_key

# Year bounds of the long-term comparison (both excluded).
YEAR_RANGE = (1980, 2013)
# Start of the hourly heat-index extract, and rows skipped from it.
EVENT_START = dt.date(2019, 6, 27)
EVENT_SKIP = 12
# Date after which the open-ended extract begins, and dates bounding the other one (all excluded).
SINCE = dt.date(2019, 5, 31)
EXTRACT_AFTER = dt.date(2019, 7, 15)
EXTRACT_BEFORE = dt.date(2019, 7, 23)
# Whole-degree thresholds of the threshold sweep (both included).
SWEEP_RANGE = (80, 110)
# Years counted as "recent" when comparing never-cool stretches.
RECENT_YEARS = 20


def _hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir).hourly()


def _daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir).daily()


def exceedance_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days per station and year with an hourly heat index of at least 80, 90, 100, 103, 105."""
    return extremes.exceedance_days(extremes.with_peak(_daily(spark, source_dir)))


def exceedance_days_year_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days per station and year with heat index >= 100, for 1980 < year < 2013.

    The year bound is on the daily table's partition column, so only the
    folders of those years are read.
    """
    lo, hi = YEAR_RANGE
    daily = _daily(spark, source_dir).where((F.col("year") > lo) & (F.col("year") < hi))
    return extremes.exceedance_days(extremes.with_peak(daily), (100,)).select("station", "year", "days")


def exceedance_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours per station and year at or above each threshold."""
    return extremes.hours_from_days(_daily(spark, source_dir))


def exceedance_hours_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours per station, year and month at or above 90, 103 and 105."""
    return extremes.hours_from_days(_daily(spark, source_dir), extremes.HOUR_MONTH_THRESHOLDS, by_month=True)


def mean_exceedance_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average days per year at or above each threshold, over years with such days."""
    return extremes.mean_exceedance_days(exceedance_days(spark, source_dir))


def all_day_above(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days per station and year whose heat index never fell below 80."""
    return extremes.all_day_above(extremes.with_low(_daily(spark, source_dir)))


def month_mean_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean July and August heat index per station and year (years with both)."""
    return extremes.month_mean_trend(_hourly(spark, source_dir))


def hot_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station-days reaching heat index 90: peak and hours at or above 90."""
    return extremes.hot_days_from_days(_daily(spark, source_dir))


def hot_day_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of consecutive calendar days reaching heat index 90, per station."""
    return extremes.day_streaks(hot_days(spark, source_dir))


def daily_heat_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily minimum and maximum hourly heat index per station."""
    return _daily(spark, source_dir).select("station", "date", "year", "min_hi", "max_hi", "n_hours")


def heat_record_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days that set a new heat-index record for their calendar day at a station."""
    return checks.record_days(extremes.with_peak(_daily(spark, source_dir)))


def station_heat_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 stations by average days per year with heat index >= 90."""
    days = extremes.exceedance_days(extremes.with_peak(_daily(spark, source_dir)), (extremes.HOT,))
    return extremes.top_stations(extremes.mean_exceedance_days(days))


def network_hot_days_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per network and year: stations reporting and station-days reaching 90."""
    wh = warehouse_for(spark, source_dir)
    stations = wh.stations().select("station", "network")
    stations = broadcast_if_bounded(stations, row_bound(stations))
    return extremes.network_hot_days(extremes.with_peak(wh.daily()), stations)


def heat_index_threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days per station and year at every whole-degree threshold from 80 to 110.

    The data behind a threshold-versus-days curve, from one pass over the
    daily maxima; zero counts are kept so every curve is complete.
    """
    return extremes.threshold_sweep(extremes.with_peak(_daily(spark, source_dir)), *SWEEP_RANGE)


def local_time_day_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily minimum and maximum heat index on each station's local standard day.

    A UTC day splits a local afternoon and evening at stations west of
    Greenwich; shifting by the station's fixed offset keeps a local day whole.
    """
    wh = warehouse_for(spark, source_dir)
    offsets = wh.stations().select("station", extremes.offset_minutes().alias("offset_minutes"))
    offsets = broadcast_if_bounded(offsets, row_bound(offsets))
    return extremes.local_day_extremes(wh.hourly(), offsets)


def station_record_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extent of each station's clean hourly record."""
    return summaries.record_span(_hourly(spark, source_dir))


def coverage_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean hourly rows per station, year and month, ordered by those keys."""
    return summaries.coverage_by_month(_hourly(spark, source_dir))


def _extract(spark: SparkSession, wh, name: str, df: DataFrame, order_by) -> DataFrame:
    """Write ``df`` as an extract in key order and return it read back as typed."""
    path = wh.path(f"extracts/{name}")
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
    write_extract(df, path, order_by)
    return spark.read.schema(schema).option("header", True).csv(path)


def monthly_means_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract: mean temperature and heat index per station, year and month."""
    wh = warehouse_for(spark, source_dir)
    df = summaries.monthly_means(wh.hourly())
    return _extract(spark, wh, "monthly_means", df, ("station", "year", "month"))


def event_window_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract: hourly heat index of each station from 2019-06-27, first 12 rows skipped."""
    wh = warehouse_for(spark, source_dir)
    rows = wh.hourly().where(F.col("date") >= F.lit(EVENT_START)).select("station", "date", "hour", "hi")
    n_stations = row_bound(wh.stations())
    df = summaries.skip_first_rows(rows, EVENT_SKIP, n_keys=n_stations)
    return _extract(spark, wh, "event_window", df, ("station", "date", "hour"))


def date_range_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract: hourly rows strictly between 2019-07-15 and 2019-07-23."""
    wh = warehouse_for(spark, source_dir)
    df = summaries.between_dates(wh.hourly(), EXTRACT_AFTER, EXTRACT_BEFORE).select(
        "station", "date", "hour", "temp", "dew", "rh", "hi"
    )
    return _extract(spark, wh, "date_range", df, ("station", "date", "hour"))


def since_date_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract: each station's hourly rows after 2019-05-31, one file per station."""
    wh = warehouse_for(spark, source_dir)
    df = summaries.between_dates(wh.hourly(), SINCE).drop("n_obs")
    path = wh.path("extracts/since_date")
    write_extract_per_key(df, path, "station", ("date", "hour"))
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
    return spark.read.schema(schema).option("header", True).csv(f"{path}/*")


def neighbour_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearby long-record stations that could stand in for each short-record station, ranked."""
    wh = warehouse_for(spark, source_dir)
    return neighbours.neighbour_candidates(wh.stations(), summaries.record_span(wh.hourly()), wh.hourly())


def regional_heat_waves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heat waves that struck whole regions: when they began and ended, how many stations they reached, how hot it got."""
    wh = warehouse_for(spark, source_dir)
    return heat_waves.regional_heat_waves(wh.daily(), wh.stations(), wh.store)


def trend_smooth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loess trend through each station's yearly days at or above each threshold."""
    days = exceedance_days(spark, source_dir)
    return smooth(days, ["station", "threshold"], "year", "days")


def recent_hot_stretches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Have stretches of never-cool days (minimum heat index >= 80) become more frequent?

    Per station: runs of consecutive never-cool days, split into the last
    ``RECENT_YEARS`` years of the station's record and the years before.
    For each period: the number of runs, runs of two or more days, the
    longest run, years covered, and runs per year; a period without runs
    has zero counts.
    """
    return extremes.stretch_frequency(extremes.with_low(_daily(spark, source_dir)), RECENT_YEARS)

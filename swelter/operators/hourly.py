"""The clean hourly table: one row per station, date and hour.

Each hour's usable, deduplicated readings are averaged. An hour is dropped
entirely when any of its readings lacks relative humidity (dew point above
temperature), so a single implausible reading removes the hour rather than
biasing it.

Plan shape: the usable readings are hash-partitioned once on
``(station, date)``. Both the deduplication (grouped on station, date, valid)
and the hourly means (grouped on station, date, hour) are satisfied by that
partitioning, so the whole cleaning costs one shuffle of the readings. A
station holding a large share of all reports is still spread over its many
dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swelter.functions.aggregates import all_present
from swelter.operators.readings import keep_first, usable, with_heat_index

# Readings of a year from which on it is split into lots.
READINGS_OF_A_LOT = 500_000
HOURLY_COLUMNS = ["station", "date", "year", "month", "day", "hour", "temp", "dew", "rh", "hi", "n_obs"]


def hourly_means(readings_hi: DataFrame, keys: tuple[str, ...] = ("station",)) -> DataFrame:
    """Hourly means of readings carrying ``date, hour, temp_f, dew_f, rh, hi``.

    Groups on ``keys + (date, hour)``; a group with any NULL ``rh`` is
    dropped. ``n_obs`` is the number of readings averaged.
    """
    grouped = readings_hi.groupBy(*keys, "date", "hour").agg(
        F.avg("temp_f").alias("temp"),
        F.avg("dew_f").alias("dew"),
        F.avg("rh").alias("rh"),
        F.avg("hi").alias("hi"),
        F.count(F.lit(1)).alias("n_obs"),
        all_present("rh").alias("complete"),
    )
    return grouped.where("complete").select(
        *keys,
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        "hour",
        "temp",
        "dew",
        "rh",
        "hi",
        "n_obs",
    )


def readings_by_day(readings: DataFrame) -> DataFrame:
    """Usable readings with their date, hash-partitioned on (station, date)."""
    return usable(readings).withColumn("date", F.to_date("valid")).repartition("station", "date")


def in_lots(readings: DataFrame, lots_a_year: int) -> DataFrame:
    """Readings with their ``date``, partitioned by ``lot``: the year, and one of ``lots_a_year`` groups of stations.

    A lot has all readings of its station-days, so they can be deduplicated and averaged, and
    written by year, where they are. The groups keep a year with many reports from landing in one task.
    """
    group = F.pmod(F.xxhash64("station"), F.lit(lots_a_year))
    return readings.withColumn("lot", F.year("date") * F.lit(lots_a_year).cast("bigint") + group).repartition("lot")


def clean_hourly_from_deduped(deduped: DataFrame) -> DataFrame:
    """Hourly table from readings already reduced to one per (station, valid), in lots or not."""
    more = ("lot",) if "lot" in deduped.columns else ()
    return hourly_means(with_heat_index(deduped, more), ("station", *more)).select(*HOURLY_COLUMNS, *more)


def clean_hourly(readings: DataFrame) -> DataFrame:
    """Readings layout (any number of copies per time) -> clean hourly table."""
    deduped = keep_first(readings_by_day(readings), extra_keys=("date",))
    return clean_hourly_from_deduped(deduped)

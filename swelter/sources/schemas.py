"""Declared schemas of the raw tables (never inferred at read time).

Measurements arrive as text exactly as downloaded; times are UTC wall-clock
timestamps without a zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

OBSERVATIONS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("valid", T.TimestampNTZType()),
        T.StructField("tmpf", T.StringType()),
        T.StructField("dwpf", T.StringType()),
        T.StructField("relh", T.StringType()),
        T.StructField("feel", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# A later re-download has the layout of the live feed.
OBSERVATION_UPDATES = OBSERVATIONS

LEGACY_OBSERVATIONS = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("date_time", T.TimestampNTZType()),
        T.StructField("temperature", T.StringType()),
        T.StructField("dew_point", T.StringType()),
        T.StructField("relative_humidity", T.StringType()),
    ]
)

STATIONS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation_m", T.DoubleType()),
        T.StructField("commissioned", T.DateType()),
        T.StructField("utc_offset", T.StringType()),
    ]
)

STATION_PAIRS = T.StructType(
    [
        T.StructField("pair_id", T.LongType()),
        T.StructField("target_station", T.StringType()),
        T.StructField("source_station", T.StringType()),
        T.StructField("train_from", T.DateType()),
        T.StructField("train_to", T.DateType()),
        T.StructField("created", T.TimestampNTZType()),
    ]
)

RAW_TABLES = {
    "observations": OBSERVATIONS,
    "observation_updates": OBSERVATION_UPDATES,
    "legacy_observations": LEGACY_OBSERVATIONS,
    "stations": STATIONS,
    "station_pairs": STATION_PAIRS,
}

# Typed readings: one layout for the feed, the re-download and the old layout.
READINGS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("valid", T.TimestampNTZType()),
        T.StructField("temp_f", T.DoubleType()),
        T.StructField("dew_f", T.DoubleType()),
        T.StructField("rh_reported", T.DoubleType()),
        T.StructField("feel_f", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
    ]
)

HOURLY = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("dew", T.DoubleType()),
        T.StructField("rh", T.DoubleType()),
        T.StructField("hi", T.DoubleType()),
        T.StructField("n_obs", T.LongType()),
    ]
)

# Per station and day: extremes, and the hours at or above each threshold as one bit per hour.
DAILY = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("min_hi", T.DoubleType()),
        T.StructField("max_hi", T.DoubleType()),
        T.StructField("n_hours", T.LongType()),
        *[T.StructField(f"hours_{k}", T.IntegerType()) for k in (80, 90, 100, 103, 105)],
        T.StructField("year", T.IntegerType()),
    ]
)

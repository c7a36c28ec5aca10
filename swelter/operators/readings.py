"""From raw station reports to one typed, deduplicated reading per time.

Readings come from two layouts: the live feed (``observations`` and its later
re-download) and an older spreadsheet layout (``legacy_observations``). Both
become one *readings* layout::

    station, valid, temp_f, dew_f, rh_reported, feel_f, received_at, source

Deduplication keeps one usable reading (temperature and dew point both
numbers) per (station, valid): the old layout wins over the feed, then the
earliest arrival, then the lowest temperature, then the lowest dew point.
That order is total on the values kept, so the result does not depend on
file order or partitioning. It is a ``min`` over a struct in a hash
aggregate, which Spark can combine map-side; no window sort is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.functions.parsing import is_bad_text, parse_number
from swelter.functions.thermo import heat_index, relative_humidity

FEED = "feed"
LEGACY = "legacy"

READING_COLUMNS = ["station", "valid", "temp_f", "dew_f", "rh_reported", "feel_f", "received_at", "source"]
DEDUPED_COLUMNS = ["station", "valid", "temp_f", "dew_f", "source"]


def ingest_feed(observations: DataFrame) -> DataFrame:
    """Typed readings of the feed layout: every input row, text parsed.

    No row is dropped or merged; unparseable text becomes NULL (see
    ``quarantine`` for listing it).
    """
    return observations.select(
        "station",
        "valid",
        parse_number("tmpf").alias("temp_f"),
        parse_number("dwpf").alias("dew_f"),
        parse_number("relh").alias("rh_reported"),
        parse_number("feel").alias("feel_f"),
        "received_at",
    )


def normalise_station(c: str | Column) -> Column:
    """Station code as used everywhere: surrounding spaces trimmed, upper case."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def ingest_legacy(legacy: DataFrame) -> DataFrame:
    """Typed readings of the old spreadsheet layout, in the readings layout."""
    return legacy.select(
        normalise_station("location").alias("station"),
        F.col("date_time").alias("valid"),
        parse_number("temperature").alias("temp_f"),
        parse_number("dew_point").alias("dew_f"),
        parse_number("relative_humidity").alias("rh_reported"),
        F.lit(None).cast("double").alias("feel_f"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(LEGACY).alias("source"),
    )


def harmonise(feed_readings: DataFrame, legacy: DataFrame) -> DataFrame:
    """Append the old layout to typed feed readings (repeats kept)."""
    feed = feed_readings.withColumn("source", F.lit(FEED)).select(*READING_COLUMNS)
    return feed.unionByName(ingest_legacy(legacy))


def usable(readings: DataFrame) -> DataFrame:
    """Readings whose temperature and dew point are both numbers."""
    return readings.where(F.col("temp_f").isNotNull() & F.col("dew_f").isNotNull())


def _source_rank() -> Column:
    return F.when(F.col("source") == F.lit(LEGACY), F.lit(0)).otherwise(F.lit(1))


def keep_first(
    readings: DataFrame,
    keys: Sequence[str] = ("station", "valid"),
    latest_arrival: bool = False,
    extra_keys: Sequence[str] = (),
    with_arrival: bool = False,
) -> DataFrame:
    """One reading per key under the precedence old layout, arrival, temp, dew.

    ``latest_arrival`` flips the arrival order (a re-download: the newest copy
    wins). ``extra_keys`` are grouping columns functionally dependent on the
    keys (for example the date of ``valid``); adding them lets an upstream
    partitioning on them satisfy this aggregation without another shuffle.
    Output: the key columns, the extra keys, ``temp_f``, ``dew_f``,
    ``source`` (and the kept row's ``received_at`` with ``with_arrival``).
    """
    if latest_arrival:
        # Largest (arrival, -temp, -dew) = latest arrival, then lowest values.
        best = F.max(
            F.struct(
                (-_source_rank()).alias("rank"),
                F.col("received_at").alias("arrival"),
                (-F.col("temp_f")).alias("neg_temp"),
                (-F.col("dew_f")).alias("neg_dew"),
                F.col("temp_f"),
                F.col("dew_f"),
                F.col("source"),
            )
        ).alias("best")
    else:
        best = F.min(
            F.struct(
                _source_rank().alias("rank"),
                F.col("received_at").alias("arrival"),
                F.col("temp_f"),
                F.col("dew_f"),
                F.col("source"),
            )
        ).alias("best")
    grouped = readings.groupBy(*keys, *extra_keys).agg(best)
    return grouped.select(
        *keys,
        *extra_keys,
        F.col("best.temp_f").alias("temp_f"),
        F.col("best.dew_f").alias("dew_f"),
        F.col("best.source").alias("source"),
        *([F.col("best.arrival").alias("received_at")] if with_arrival else []),
    )


def dedupe(readings: DataFrame) -> DataFrame:
    """One usable reading per (station, valid); see module docstring."""
    return keep_first(usable(readings))


def with_heat_index(readings: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Calendar parts (no zone shift), relative humidity and heat index.

    An existing ``date`` column (the date of ``valid``) is reused, which keeps
    a partitioning on it visible to later aggregations; so are the columns ``more``.
    """
    date = F.col("date") if "date" in readings.columns else F.to_date("valid").alias("date")
    return readings.select(
        "station",
        "valid",
        date,
        F.year("valid").alias("year"),
        F.month("valid").alias("month"),
        F.dayofmonth("valid").alias("day"),
        F.hour("valid").alias("hour"),
        "temp_f",
        "dew_f",
        *more,
    ).withColumn("rh", relative_humidity("temp_f", "dew_f")).withColumn("hi", heat_index("temp_f", "rh"))


def quarantine(
    df: DataFrame,
    table_name: str,
    station: Column,
    valid: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Every checked text value that is neither missing nor a number.

    One scan of ``df``: the checked columns are turned into rows with
    ``inline`` and filtered, keeping the raw value exactly as stored.
    Output: ``source_table, station, valid, column_name, raw_value``.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
    return (
        df.select(station.alias("station"), valid.alias("valid"), F.inline(cells))
        .where(is_bad_text("raw_value"))
        .select(F.lit(table_name).alias("source_table"), "station", "valid", "column_name", "raw_value")
    )


def quarantine_feed(observations: DataFrame, table_name: str = "observations") -> DataFrame:
    """Bad temperature / dew point text of a feed-layout table."""
    return quarantine(observations, table_name, F.col("station"), F.col("valid"), ["tmpf", "dwpf"])


def quarantine_legacy(legacy: DataFrame, table_name: str = "legacy_observations") -> DataFrame:
    """Bad temperature / dew point text of the old layout."""
    return quarantine(
        legacy, table_name, normalise_station("location"), F.col("date_time"), ["temperature", "dew_point"]
    )


def legacy_conflicts(readings: DataFrame) -> DataFrame:
    """(station, valid) where the kept old-layout and kept feed readings differ.

    Both sides are reduced with the deduplication order within their own
    layout in one aggregation (conditional struct minimums), so the table is
    shuffled once.
    """
    use = usable(readings)
    order = F.struct(F.col("received_at").alias("arrival"), F.col("temp_f"), F.col("dew_f"))
    legacy_best = F.min(F.when(F.col("source") == F.lit(LEGACY), order)).alias("legacy")
    feed_best = F.min(F.when(F.col("source") == F.lit(FEED), order)).alias("feed")
    both = use.groupBy("station", "valid").agg(legacy_best, feed_best)
    differs = ~F.col("legacy.temp_f").eqNullSafe(F.col("feed.temp_f")) | ~F.col("legacy.dew_f").eqNullSafe(
        F.col("feed.dew_f")
    )
    return both.where(F.col("legacy").isNotNull() & F.col("feed").isNotNull() & differs).select(
        "station",
        "valid",
        F.col("legacy.temp_f").alias("legacy_temp"),
        F.col("legacy.dew_f").alias("legacy_dew"),
        F.col("feed.temp_f").alias("feed_temp"),
        F.col("feed.dew_f").alias("feed_dew"),
    )

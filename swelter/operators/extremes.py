"""Extreme-heat questions over an hourly history.

Every operator takes an hourly DataFrame with ``date, year, month, hour, hi``
plus key columns (``station`` for clean station tables, ``pair_id`` for
estimated-plus-observed histories) and answers for all keys at once.

Several thresholds are answered in one pass: one conditional count per
threshold in a single aggregation (combined map-side), then unpivoted, with
zero counts dropped because years without a qualifying day are absent, not
zero. This replaces one scan and one distinct per threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swelter.functions.aggregates import strict_min

Keys = Sequence[str]

DAY_THRESHOLDS = (80, 90, 100, 103, 105)
HOUR_MONTH_THRESHOLDS = (90, 103, 105)
HOT = 90
NEVER_COOL = 80


def _unpivot_counts(df: DataFrame, ids: Keys, thresholds: Sequence[int], name: str) -> DataFrame:
    """Wide ``c_<k>`` counts -> rows ``(*ids, threshold, name)`` without zeros."""
    values = ", ".join(f"{int(k)}, c_{int(k)}" for k in thresholds)
    stacked = df.select(*ids, F.expr(f"stack({len(thresholds)}, {values}) as (threshold, {name})"))
    return stacked.where(F.col(name) > 0).select(*ids, F.col("threshold").cast("int"), F.col(name).cast("bigint"))


def daily_heat(hourly: DataFrame) -> DataFrame:
    """Per (station, date): ``min_hi, max_hi, n_hours, year`` and, for each threshold k, the hours at or above it.

    ``hours_<k>`` has one bit per hour of the day. The day and hour reports of observed
    stations read this table, which has a 24th of the hourly table's rows.
    """
    bit = F.call_function("shiftleft", F.lit(1), F.col("hour"))
    hours = [F.coalesce(F.bit_or(F.when(F.col("hi") >= k, bit)), F.lit(0)).alias(f"hours_{k}") for k in DAY_THRESHOLDS]
    days = hourly.groupBy("station", "date").agg(
        F.min("hi").alias("min_hi"), F.max("hi").alias("max_hi"), F.count(F.lit(1)).alias("n_hours"), *hours
    )
    return days.withColumn("year", F.year("date"))


def with_peak(daily: DataFrame) -> DataFrame:
    """Days of ``daily_heat`` as one hour each, the hottest: enough for questions about a day's peak."""
    return daily.withColumn("hi", F.col("max_hi"))


def with_low(daily: DataFrame) -> DataFrame:
    """Days of ``daily_heat`` as one hour each, the coolest: enough for questions about a day's minimum."""
    return daily.withColumn("hi", F.col("min_hi"))


def hours_from_days(daily: DataFrame, thresholds: Sequence[int] = DAY_THRESHOLDS, by_month: bool = False) -> DataFrame:
    """``exceedance_hours`` of observed stations, added up from ``daily_heat``."""
    grain = ["station", "year", "month"] if by_month else ["station", "year"]
    counts = daily.withColumn("month", F.month("date")).groupBy(*grain).agg(
        *[F.sum(F.bit_count(f"hours_{k}")).alias(f"c_{k}") for k in thresholds]
    )
    return _unpivot_counts(counts, grain, thresholds, "hours")


def hot_days_from_days(daily: DataFrame, threshold: int = HOT) -> DataFrame:
    """``hot_days`` of observed stations, read from ``daily_heat``."""
    hours = F.bit_count(f"hours_{threshold}").cast("bigint").alias("hours_at_or_above")
    return daily.where(F.col("max_hi") >= threshold).select("station", "date", "max_hi", hours)


def daily_extremes(hourly: DataFrame, keys: Keys = ("station",), strict: bool = False) -> DataFrame:
    """Per (keys, date): ``year, min_hi, max_hi, n_hours``.

    With ``strict`` the minimum and maximum are NULL when any row of the date
    has a NULL heat index (an estimated hour can lack one); otherwise NULLs
    are ignored.
    """
    lo = strict_min("hi") if strict else F.min("hi")
    hi = F.when(F.count("hi") == F.count(F.lit(1)), F.max("hi")) if strict else F.max("hi")
    return hourly.groupBy(*keys, "date").agg(
        F.year("date").alias("year"),
        lo.alias("min_hi"),
        hi.alias("max_hi"),
        F.count(F.lit(1)).alias("n_hours"),
    )


def exceedance_days(
    hourly: DataFrame, thresholds: Sequence[int] = DAY_THRESHOLDS, keys: Keys = ("station",)
) -> DataFrame:
    """Days per (keys, year, threshold) with some hourly ``hi >= threshold``.

    A date counts once however many of its rows qualify; NULL ``hi`` never
    qualifies. One aggregation to daily maxima, one to yearly counts.
    """
    daily = hourly.groupBy(*keys, "date").agg(F.max("hi").alias("max_hi"))
    yearly = daily.groupBy(*keys, F.year("date").alias("year")).agg(
        *[F.count_if(F.col("max_hi") >= F.lit(float(k))).alias(f"c_{int(k)}") for k in thresholds]
    )
    return _unpivot_counts(yearly, [*keys, "year"], thresholds, "days")


def exceedance_hours(
    hourly: DataFrame, thresholds: Sequence[int] = DAY_THRESHOLDS, keys: Keys = ("station",), by_month: bool = False
) -> DataFrame:
    """Rows per (keys, year[, month], threshold) with ``hi >= threshold``.

    Every row counts, so an estimate and an observation of the same hour
    both count in a combined history.
    """
    grain = [*keys, "year", "month"] if by_month else [*keys, "year"]
    counts = hourly.groupBy(*grain).agg(
        *[F.count_if(F.col("hi") >= F.lit(float(k))).alias(f"c_{int(k)}") for k in thresholds]
    )
    return _unpivot_counts(counts, grain, thresholds, "hours")


def mean_exceedance_days(days: DataFrame, keys: Keys = ("station",)) -> DataFrame:
    """Mean of yearly day counts over the years present, per (keys, threshold)."""
    return days.groupBy(*keys, "threshold").agg(
        F.avg("days").alias("mean_days"), F.count(F.lit(1)).alias("n_years")
    )


def all_day_above(
    hourly: DataFrame, threshold: float = NEVER_COOL, keys: Keys = ("station",), strict: bool = False
) -> DataFrame:
    """Days per (keys, year) whose minimum hourly ``hi`` is >= ``threshold``.

    Missing hours are not counted as cool. With ``strict`` a date with any
    NULL ``hi`` has no minimum and never counts.
    """
    daily = daily_extremes(hourly, keys, strict=strict)
    return (
        daily.where(F.col("min_hi") >= F.lit(float(threshold)))
        .groupBy(*keys, "year")
        .agg(F.count(F.lit(1)).alias("days"))
    )


def hot_days(hourly: DataFrame, threshold: float = HOT, keys: Keys = ("station",)) -> DataFrame:
    """Station-days whose peak ``hi`` reached ``threshold``: peak and hours at/above."""
    k = F.lit(float(threshold))
    daily = hourly.groupBy(*keys, "date").agg(
        F.max("hi").alias("max_hi"), F.count_if(F.col("hi") >= k).alias("hours_at_or_above")
    )
    return daily.where(F.col("max_hi") >= k)


def day_streaks(days: DataFrame, keys: Keys = ("station",)) -> DataFrame:
    """Maximal runs of consecutive calendar dates among ``days`` (keys, date).

    Gaps-and-islands: within a key, ``date - row_number`` is constant along a
    run of consecutive dates. The window holds one row per qualifying date of
    a key, so its size is bounded by the calendar, not by report volume.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    islands = days.select(*keys, "date").withColumn(
        "island", F.date_sub(F.col("date"), F.row_number().over(w).cast("int"))
    )
    runs = islands.groupBy(*keys, "island").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date")
    )
    return runs.select(
        *keys,
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + F.lit(1)).cast("int").alias("length_days"),
    )


def month_mean_trend(hourly: DataFrame, keys: Keys = ("station",), months: tuple[int, int] = (7, 8)) -> DataFrame:
    """Mean ``hi`` of two months side by side per (keys, year), in one pass.

    Only years having rows (with a heat index) in both months are kept.
    """
    first, second = months
    per_year = (
        hourly.where(F.col("month").isin(first, second) & F.col("hi").isNotNull())
        .groupBy(*keys, "year")
        .agg(
            F.avg(F.when(F.col("month") == first, F.col("hi"))).alias("july_mean_hi"),
            F.avg(F.when(F.col("month") == second, F.col("hi"))).alias("august_mean_hi"),
        )
    )
    return per_year.where(F.col("july_mean_hi").isNotNull() & F.col("august_mean_hi").isNotNull())


def top_stations(mean_days: DataFrame, threshold: int = HOT, n: int = 20) -> DataFrame:
    """The ``n`` stations with the highest mean days at ``threshold``, ranked.

    A top-k report: Spark keeps a bounded heap per partition
    (TakeOrderedAndProject) before the final merge.
    """
    top = (
        mean_days.where(F.col("threshold") == threshold)
        .orderBy(F.col("mean_days").desc(), F.col("station").asc())
        .limit(n)
    )
    w = Window.orderBy(F.col("mean_days").desc(), F.col("station").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "station", "mean_days", "n_years")


def network_hot_days(hourly: DataFrame, stations: DataFrame, threshold: float = HOT) -> DataFrame:
    """Per (network, year): stations reporting and station-days reaching ``threshold``.

    Hourly rows are first reduced to one row per (station, year), so the join
    with station metadata works on a table bounded by stations x years.
    """
    daily = hourly.groupBy("station", "date").agg(F.max("hi").alias("max_hi"))
    per_year = daily.groupBy("station", F.year("date").alias("year")).agg(
        F.count_if(F.col("max_hi") >= F.lit(float(threshold))).alias("hot")
    )
    meta = stations.select("station", "network")
    return (
        per_year.join(meta, "station")
        .groupBy("network", "year")
        .agg(
            F.count(F.lit(1)).alias("stations_reporting"),
            F.sum("hot").cast("bigint").alias("hot_station_days"),
        )
    )


def stretch_frequency(
    hourly: DataFrame, recent_years: int = 20, threshold: float = NEVER_COOL, keys: Keys = ("station",)
) -> DataFrame:
    """Runs of never-cool days in the last ``recent_years`` of each record versus the years before.

    A never-cool day has a minimum hourly ``hi`` >= ``threshold`` (as in
    ``all_day_above``). Runs come from ``day_streaks``; a run belongs to the
    period of its first day. Each key's record spans its first to last year
    with rows; the recent period is its last ``recent_years`` years and the
    earlier period the rest. Every key gets both periods, with zero counts
    where it has no run, so a key whose runs only appear recently shows it.
    Output per (keys, period): ``n_years, n_stretches, n_multi_day,
    longest_days, stretches_per_year`` (NULL when the period has no years).
    """
    daily = daily_extremes(hourly, keys)
    runs = day_streaks(daily.where(F.col("min_hi") >= F.lit(float(threshold))).select(*keys, "date"), keys)
    span = hourly.groupBy(*keys).agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    cut = F.col("last_year") - F.lit(recent_years - 1)
    recent = F.year("start_date") >= cut
    tagged = runs.join(span, list(keys))
    per_key = tagged.groupBy(*keys).agg(
        *[
            agg.alias(f"{name}_{period}")
            for period, inside in (("recent", recent), ("earlier", ~recent))
            for name, agg in (
                ("n", F.count_if(inside)),
                ("multi", F.count_if(inside & (F.col("length_days") >= 2))),
                ("longest", F.max(F.when(inside, F.col("length_days")))),
            )
        ]
    )
    both = span.join(per_key, list(keys), "left")
    record = F.col("last_year") - F.col("first_year") + 1
    periods = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(period).alias("period"),
                    n_years.cast("int").alias("n_years"),
                    F.coalesce(F.col(f"n_{period}"), F.lit(0)).cast("bigint").alias("n_stretches"),
                    F.coalesce(F.col(f"multi_{period}"), F.lit(0)).cast("bigint").alias("n_multi_day"),
                    F.coalesce(F.col(f"longest_{period}"), F.lit(0)).cast("int").alias("longest_days"),
                )
                for period, n_years in (
                    ("recent", F.least(F.lit(recent_years), record)),
                    ("earlier", F.greatest(F.lit(0), record - F.lit(recent_years))),
                )
            ]
        )
    )
    out = both.select(*keys, periods)
    return out.withColumn(
        "stretches_per_year", F.col("n_stretches") / F.when(F.col("n_years") > 0, F.col("n_years"))
    )


def threshold_sweep(hourly: DataFrame, lo: int = 80, hi: int = 110, keys: Keys = ("station",)) -> DataFrame:
    """Days per (keys, year) reaching every whole-degree threshold ``lo..hi``.

    For a whole-number threshold ``k``, ``max_hi >= k`` exactly when
    ``floor(max_hi) >= k``, so each day is reduced to the highest threshold it
    reached (``lo - 1`` when none, or when the day has no heat index). Days are
    counted per (keys, year, level) — at most ``hi - lo + 2`` rows per key and
    year — and only those small counts are expanded to every threshold and
    summed. Every threshold gets a row, zero included, next to ``n_days``, the
    days of the year with any row, so each (keys, year) is a complete curve.
    """
    daily = hourly.groupBy(*keys, "date").agg(F.max("hi").alias("max_hi"))
    level = F.when(F.col("max_hi") >= F.lit(float(lo)), F.least(F.floor("max_hi"), F.lit(hi))).otherwise(lo - 1)
    per_level = daily.groupBy(*keys, F.year("date").alias("year"), level.cast("int").alias("level")).agg(
        F.count(F.lit(1)).alias("n")
    )
    expanded = per_level.select(*keys, "year", "level", "n", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("threshold"))
    return expanded.groupBy(*keys, "year", "threshold").agg(
        F.sum(F.when(F.col("level") >= F.col("threshold"), F.col("n")).otherwise(0)).cast("bigint").alias("days"),
        F.sum("n").cast("bigint").alias("n_days"),
    )


def offset_minutes(utc_offset: str = "utc_offset"):
    """Minutes east of UTC from text such as ``UTC-05:00``, ``UTC+5:30`` or ``UTC``; NULL otherwise."""
    pattern = r"^UTC(?:([+-])(\d{1,2})(?::?(\d{2}))?)?$"
    text = F.trim(F.col(utc_offset))
    ok = text.rlike(pattern)
    sign = F.when(F.regexp_extract(text, pattern, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.coalesce(F.nullif(F.regexp_extract(text, pattern, 2), F.lit("")).cast("int"), F.lit(0))
    minutes = F.coalesce(F.nullif(F.regexp_extract(text, pattern, 3), F.lit("")).cast("int"), F.lit(0))
    return F.when(ok, sign * (hours * 60 + minutes))


def local_day_extremes(hourly: DataFrame, offsets: DataFrame) -> DataFrame:
    """Daily heat extremes per station on its local standard day.

    ``offsets`` has one row per station with ``offset_minutes`` east of UTC
    (broadcast by the caller behind a size check). An hourly row at UTC
    ``date`` and ``hour`` falls on local date ``date + floor((60*hour +
    offset) / 1440)``; the offset is within a day, so that is the UTC date or
    its neighbour. A station without a known offset keeps its UTC day, with
    ``offset_minutes`` NULL. Output per (station, local_date): ``year,
    offset_minutes, min_hi, max_hi, n_hours``.
    """
    joined = hourly.join(offsets, "station", "left")
    shift = F.floor((F.col("hour") * 60 + F.coalesce(F.col("offset_minutes"), F.lit(0))) / F.lit(1440))
    local = joined.withColumn("local_date", F.date_add(F.col("date"), shift.cast("int")))
    return local.groupBy("station", "local_date").agg(
        F.year("local_date").alias("year"),
        F.max("offset_minutes").alias("offset_minutes"),
        F.min("hi").alias("min_hi"),
        F.max("hi").alias("max_hi"),
        F.count(F.lit(1)).alias("n_hours"),
    )

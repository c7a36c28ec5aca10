"""Estimating a short-record station from a long-record neighbour.

A *pair* (``station_pairs``: pair_id, target_station, source_station,
train_from, train_to) says which long-record station (the source) stands in
for which short-record station (the target). For each pair:

1. ``paired_rows``: the target's and the source's hourly rows joined on
   (date, hour) inside the training period;
2. ``diurnal_bias``: the mean target-minus-source difference per month of
   year and hour of day (at most 12 x 24 cells per pair);
3. ``estimate``: the source's whole history shifted by that offset, with
   humidity and heat index recomputed from the shifted temperature and dew
   point (the humidity and heat-index offsets are not added);
4. ``overlay``: estimate and real observations stacked, exact copies merged.

A source that serves many pairs makes an estimate many times as long as the hourly
table. Those rows are never shuffled: source hours are dealt out before pairs
multiply them, and only estimates of observed hours meet observations.

Every pair is handled on its own, even when two ids name the same stations.

Joins: the pair table has one row per pair and the offset table at most 288
rows per pair, so both are broadcast when their row bound (checked from the
pair count) is small, and shuffled otherwise. Hourly rows are joined on
(pair_id, date, hour), a key with no hot value even when one source station
serves most pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swelter.functions.aggregates import exact_mean, exact_parts, joined_parts, strict_avg
from swelter.functions.thermo import heat_index, relative_humidity
from swelter.operators.joins import broadcast_if_bounded

MEASURES = ("temp", "dew", "rh", "hi")
HISTORY_COLUMNS = ["pair_id", "date", "year", "month", "day", "hour", "temp", "dew", "rh", "hi"]
BIAS_CELLS_PER_PAIR = 12 * 24
# Estimated rows that one task makes and sorts, some 150 MB.
ROWS_OF_A_TASK = 1_000_000


def _in_training(date_col: str = "date"):
    d = F.col(date_col)
    return (F.col("train_from").isNull() | (d >= F.col("train_from"))) & (
        F.col("train_to").isNull() | (d <= F.col("train_to"))
    )


def station_rows(hourly: DataFrame, pairs: DataFrame, role: str, n_pairs: int | None = None) -> DataFrame:
    """Hourly rows of each pair's ``role`` station ('target' or 'source'), tagged with pair_id."""
    side = pairs.select(
        "pair_id", F.col(f"{role}_station").alias("station"), "target_station", "source_station", "train_from", "train_to"
    )
    side = broadcast_if_bounded(side, n_pairs)
    return hourly.join(side, "station")


# What a target's hour and its source's hour have in common.
MEETING_KEYS = ("source_station", "date", "hour")


def source_rows(hourly: DataFrame) -> DataFrame:
    """Hourly rows as the source side of a pair: ``MEETING_KEYS`` and ``s_*`` measures."""
    return hourly.select(F.col("station").alias("source_station"), "date", "hour", *[F.col(m).alias(f"s_{m}") for m in MEASURES])


def used_source_rows(hourly: DataFrame, pairs: DataFrame, n_pairs: int | None = None) -> DataFrame:
    """``source_rows`` of the stations that stand in for others, so that no other hours are shuffled."""
    return source_rows(hourly).join(broadcast_if_bounded(pairs.select("source_station"), n_pairs), "source_station", "left_semi")


def paired_rows(hourly: DataFrame, pairs: DataFrame, n_pairs: int | None = None, sources: DataFrame | None = None) -> DataFrame:
    """Target and source hourly rows of each pair on equal (date, hour) in training.

    Output: ``pair_id, date, hour, month`` and ``t_*`` / ``s_*`` measures.
    Only target rows are tagged with their pair; they meet the hourly table on
    (source station, date, hour), so a source that serves many pairs is
    shuffled once. ``sources`` are the ``source_rows`` if they are stored already;
    in buckets of those keys they are not shuffled at all.
    """
    t = station_rows(hourly, pairs, "target", n_pairs).where(_in_training()).select(
        "pair_id", "source_station", "date", "hour", "month", *[F.col(m).alias(f"t_{m}") for m in MEASURES]
    )
    return t.join(used_source_rows(hourly, pairs, n_pairs) if sources is None else sources, [*MEETING_KEYS]).drop("source_station")


def paired_diff(paired: DataFrame) -> DataFrame:
    """Target minus source per measure for each paired hour."""
    return paired.select(
        "pair_id",
        "date",
        "hour",
        "month",
        *[(F.col(f"t_{m}") - F.col(f"s_{m}")).alias(f"{m}_diff") for m in MEASURES],
    )


def offset_cells(diff: DataFrame) -> DataFrame:
    """Sums behind the offsets: one row per (pair_id, month of a year, hour), with ``date`` its first day.

    Cells add up, so offsets over any set of years come from this table, and new
    hours change only the cells they fall in.
    """
    parts = [part for m in MEASURES for part in exact_parts(m, f"{m}_diff")]
    return diff.groupBy("pair_id", F.trunc("date", "month").alias("date"), "hour").agg(F.count(F.lit(1)).alias("n"), *parts)


def bias_from_cells(cells: DataFrame) -> DataFrame:
    """Mean difference per (pair_id, month, hour); cells without pairs are absent."""
    parts = [part for m in MEASURES for part in joined_parts(m)]
    joined = cells.groupBy("pair_id", F.month("date").alias("month"), "hour").agg(F.sum("n").alias("n"), *parts)
    return joined.select("pair_id", "month", "hour", *[exact_mean(m).alias(f"{m}_diff") for m in MEASURES], F.col("n").alias("n_hours"))


def diurnal_bias(diff: DataFrame) -> DataFrame:
    """Mean difference per (pair_id, month, hour) of hourly differences."""
    return bias_from_cells(offset_cells(diff))


def offset_stability(cells: DataFrame, measures: tuple[str, ...] = ("temp", "dew")) -> DataFrame:
    """How much the month-by-hour offset moves from one training year to the next.

    ``cells`` hold the offsets of each year, which are summarised per
    (pair_id, month, hour): ``n_years``, the mean, sample standard deviation
    (NULL for one year), least and greatest yearly offset of each measure,
    and ``n_hours`` behind them. A large spread next to a small mean says one
    fixed offset is a poor stand-in.
    """
    yearly = cells.select("pair_id", F.month("date").alias("month"), "hour", "n", *[exact_mean(m).alias(m) for m in measures])
    stats = []
    for m in measures:
        stats += [
            F.avg(m).alias(f"{m}_mean"),
            F.stddev_samp(m).alias(f"{m}_sd"),
            F.min(m).alias(f"{m}_min"),
            F.max(m).alias(f"{m}_max"),
        ]
    return yearly.groupBy("pair_id", "month", "hour").agg(
        F.count(F.lit(1)).alias("n_years"), *stats, F.sum("n").cast("bigint").alias("n_hours")
    )


def estimate(hourly: DataFrame, pairs: DataFrame, bias: DataFrame, n_pairs: int | None = None) -> DataFrame:
    """The source's whole history shifted by the pair's month-by-hour offset.

    Only rows whose (month, hour) has an offset are estimated. Humidity and
    heat index are recomputed from the shifted temperature and dew point.
    If ``hourly`` has ``observed_pairs``, ``observed`` tells whether the target was observed as well.
    """
    src = station_rows(hourly, pairs, "source", n_pairs)
    seen = []
    if "observed_pairs" in hourly.columns:
        seen = [F.coalesce(F.array_contains("observed_pairs", F.col("pair_id")), F.lit(False)).alias("observed")]
    src = src.select("pair_id", "target_station", "date", "year", "month", "day", "hour", "temp", "dew", *seen)
    return shifted(src, bias, n_pairs)


def shifted(src: DataFrame, bias: DataFrame, n_pairs: int | None = None) -> DataFrame:
    """Source hours tagged with their pair, as estimates of its target."""
    offsets = broadcast_if_bounded(
        bias.select("pair_id", "month", "hour", "temp_diff", "dew_diff"),
        None if n_pairs is None else n_pairs * BIAS_CELLS_PER_PAIR,
    )
    moved = [(F.col(c) + F.col(f"{c}_diff")).alias(c) if c in ("temp", "dew") else c for c in src.columns]
    estimated = src.join(offsets, ["pair_id", "month", "hour"]).select(*moved)
    return estimated.withColumn("rh", relative_humidity("temp", "dew")).withColumn("hi", heat_index("temp", "rh"))


def estimate_observed(hourly: DataFrame, pairs: DataFrame, bias: DataFrame, n_pairs: int | None = None) -> DataFrame:
    """The rows of ``estimate`` in whose hours the target was observed as well, without making the others."""
    seen = station_rows(hourly, pairs, "target", n_pairs).select("pair_id", *MEETING_KEYS, "month")
    src = used_source_rows(hourly, pairs, n_pairs).select(*MEETING_KEYS, F.col("s_temp").alias("temp"), F.col("s_dew").alias("dew"))
    met = seen.join(src, [*MEETING_KEYS]).select("pair_id", "date", "month", "hour", "temp", "dew", F.lit(True).alias("observed"))
    return shifted(met, bias, n_pairs)


def in_tasks_of_days(hourly: DataFrame, pairs: DataFrame, n_pairs: int | None = None, keys: tuple[str, ...] = ("station", "date")) -> DataFrame:
    """``hourly`` rows of source stations, dealt out by ``keys`` before pairs multiply them.

    A station that stands in for many is shuffled once, not once for each of them. There are
    so many tasks that the rows each makes for its pairs fit in memory.
    """
    uses = pairs.groupBy(F.col("source_station").alias("station")).agg(F.count(F.lit(1)).alias("uses"))
    uses = broadcast_if_bounded(uses, n_pairs)
    made = hourly.groupBy("station").count().join(uses, "station").agg(F.sum(F.col("count") * F.col("uses"))).first()[0] or 0
    return hourly.join(uses, "station", "left_semi").repartition(made // ROWS_OF_A_TASK + 1, *keys)


def with_observed_pairs(hourly: DataFrame, pairs: DataFrame, n_pairs: int | None = None) -> DataFrame:
    """``hourly`` with ``observed_pairs``: pairs with this station as source whose target was observed in the same hour."""
    seen = station_rows(hourly, pairs, "target", n_pairs).groupBy(F.col("source_station").alias("station"), "date", "hour")
    return hourly.join(seen.agg(F.collect_list("pair_id").alias("observed_pairs")), ["station", "date", "hour"], "left")


def combined_estimate(estimated: DataFrame, weights: DataFrame, n_pairs: int | None = None) -> DataFrame:
    """One history per target from the estimates of all its neighbours.

    ``weights`` gives each ``pair_id`` its ``weight``. Temperature and dew point are
    weighted means per target, date and hour; humidity and heat index are
    recomputed. An hour with one estimate keeps its values bit for bit.
    """
    weighted = estimated.join(broadcast_if_bounded(weights.select("pair_id", "weight"), n_pairs), "pair_id")
    means = {m: F.sum(F.col(m) * F.col("weight")) / F.sum("weight") for m in ("temp", "dew")}
    both = weighted.groupBy("target_station", "date", "hour").agg(
        *[F.when(F.min(m) == F.max(m), F.min(m)).otherwise(mean).alias(m) for m, mean in means.items()],
        F.count(F.lit(1)).alias("n_sources"),
    )
    both = both.withColumn("rh", relative_humidity("temp", "dew")).withColumn("hi", heat_index("temp", "rh"))
    return both.select("target_station", "date", "hour", *MEASURES, "n_sources")


def target_history(hourly: DataFrame, pairs: DataFrame, n_pairs: int | None = None) -> DataFrame:
    """Each pair's target observations in the history layout (no ``n_obs``)."""
    return station_rows(hourly, pairs, "target", n_pairs).select(*HISTORY_COLUMNS)


def at_observed_hours(estimated: DataFrame, target_obs: DataFrame) -> DataFrame:
    """Estimates of hours in which the target was observed, known from ``observed`` if it is there.

    A source's history can be far longer than the target's, so this leaves little to join.
    """
    if "observed" in estimated.columns:
        return estimated.where("observed")
    return estimated.join(target_obs.select("pair_id", "date", "hour"), ["pair_id", "date", "hour"], "left_semi")


def verify(target_obs: DataFrame, estimated: DataFrame) -> DataFrame:
    """Mean estimate-minus-observed error per (pair_id, year, month).

    Hours without an estimate or with an undefined estimated heat index are
    left out. In-sample where the hour was used to learn the offset.
    """
    est = at_observed_hours(estimated, target_obs).select("pair_id", "date", "hour", *[F.col(m).alias(f"e_{m}") for m in MEASURES])
    joined = target_obs.select("pair_id", "date", "hour", "year", "month", *MEASURES).join(
        est, ["pair_id", "date", "hour"]
    )
    # As a filter, this would repeat the formula of the heat index, which is too long to be compiled twice.
    defined = F.col("e_hi").isNotNull()
    errors = [F.avg(F.when(defined, F.col(f"e_{m}") - F.col(m))).alias(f"{m}_error") for m in MEASURES]
    return joined.groupBy("pair_id", "year", "month").agg(*errors, F.count_if(defined).alias("n_hours")).where("n_hours > 0")


def overlay(
    estimated: DataFrame,
    target_obs: DataFrame,
    stored: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    met: DataFrame | None = None,
) -> DataFrame:
    """Estimate and observations stacked; rows equal in every column merged.

    A pair has at most one estimate and one observation of an hour, so only
    these two can be equal. Observations that are no such copies pass through
    ``stored``; the estimate stays where it is. ``met`` are the estimates of
    observed hours, if they are at hand.
    """
    keys = ["pair_id", "date", "hour"]
    met = at_observed_hours(estimated, target_obs) if met is None else met
    est = met.select(*keys, *[F.col(m).alias(f"e_{m}") for m in MEASURES], F.lit(True).alias("met"))
    copy = reduce(Column.__and__, [F.col(m).eqNullSafe(F.col(f"e_{m}")) for m in MEASURES], F.col("met").isNotNull())
    own = target_obs.join(est, keys, "left").where(~copy).select(*HISTORY_COLUMNS)
    return estimated.select(*HISTORY_COLUMNS).unionByName(stored(own))


def gap_filled(estimated: DataFrame, target_obs: DataFrame) -> DataFrame:
    """Observed values where the target has a row, the estimate elsewhere."""
    keys = ["pair_id", "date", "hour"]
    if "observed" in estimated.columns:
        rest = estimated.where(~F.col("observed"))
    else:
        rest = estimated.join(target_obs.select(*keys), keys, "left_anti")
    columns = ["pair_id", "date", "year", "month", "day", "hour", *MEASURES]
    return target_obs.select(*columns, F.lit("observed").alias("origin")).unionByName(
        rest.select(*columns, F.lit("estimated").alias("origin"))
    )


def hourly_gap_profile(hourly: DataFrame, pairs: DataFrame, year: int, month: int, n_pairs: int | None = None):
    """Mean target-minus-source heat index per hour of day in one year-month.

    Both sides are filtered to the month before the join. The mean is NULL
    for an hour of day where any target row lacks a source row.
    """
    in_month = hourly.where((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))
    t = station_rows(in_month, pairs, "target", n_pairs).select("pair_id", "date", "hour", F.col("hi").alias("t_hi"))
    s = station_rows(in_month, pairs, "source", n_pairs).select("pair_id", "date", "hour", F.col("hi").alias("s_hi"))
    gaps = t.join(s, ["pair_id", "date", "hour"], "left").withColumn("gap", F.col("t_hi") - F.col("s_hi"))
    return gaps.groupBy("pair_id", "hour").agg(
        strict_avg("gap").alias("mean_hi_gap"), F.count(F.lit(1)).alias("n_hours")
    )


def day_profile(hourly: DataFrame, pairs: DataFrame, day, n_pairs: int | None = None) -> DataFrame:
    """Hour-by-hour target and source heat index and temperature on ``day``.

    A missing source hour gives 0 for its values, not NULL.
    """
    on_day = hourly.where(F.col("date") == F.lit(day))
    t = station_rows(on_day, pairs, "target", n_pairs).select(
        "pair_id", "hour", F.col("hi").alias("target_hi"), F.col("temp").alias("target_temp")
    )
    s = station_rows(on_day, pairs, "source", n_pairs).select(
        "pair_id", "hour", F.col("hi").alias("source_hi"), F.col("temp").alias("source_temp")
    )
    return (
        t.join(s, ["pair_id", "hour"], "left")
        .select("pair_id", "hour", "target_hi", "source_hi", "target_temp", "source_temp")
        .na.fill(0.0, ["source_hi", "source_temp"])
    )


def residual_check(paired: DataFrame, estimated: DataFrame) -> DataFrame:
    """Mean estimate-minus-observed temp and dew over the training hours.

    Over the hours that learned the offset the residuals average to zero up
    to floating-point error: a check that the offset was applied as learned.
    """
    obs = paired.select("pair_id", "date", "hour", "month", "t_temp", "t_dew")
    est = at_observed_hours(estimated, paired).select("pair_id", "date", "hour", F.col("temp").alias("e_temp"), F.col("dew").alias("e_dew"))
    joined = obs.join(est, ["pair_id", "date", "hour"])
    return joined.groupBy("pair_id", "month", "hour").agg(
        F.avg(F.col("e_temp") - F.col("t_temp")).alias("temp_residual"),
        F.avg(F.col("e_dew") - F.col("t_dew")).alias("dew_residual"),
        F.count(F.lit(1)).alias("n_hours"),
    )


def pair_validation(pairs: DataFrame, stations: DataFrame, hourly: DataFrame, paired: DataFrame) -> DataFrame:
    """One row per pair: are both stations known, distinct, with data and overlap.

    Station metadata and per-station hourly counts are one row per station;
    paired-hour counts one row per pair. The duplicate check is a window over
    pairs with the same two stations.
    """
    known = stations.select("station").distinct()
    per_station = hourly.groupBy("station").agg(F.count(F.lit(1)).alias("n"))
    per_pair = paired.groupBy("pair_id").agg(F.count(F.lit(1)).alias("paired_hours"))
    w = Window.partitionBy("target_station", "source_station")
    first = F.min("pair_id").over(w)
    second = F.min(F.when(F.col("pair_id") != first, F.col("pair_id"))).over(w)
    p = pairs.select("pair_id", "target_station", "source_station").withColumn("first", first)
    p = p.withColumn(
        "duplicate_of", F.when(F.col("pair_id") != F.col("first"), F.col("first")).otherwise(second)
    )
    tk = known.select(F.col("station").alias("target_station"), F.lit(True).alias("target_known"))
    sk = known.select(F.col("station").alias("source_station"), F.lit(True).alias("source_known"))
    th = per_station.select(F.col("station").alias("target_station"), F.col("n").alias("target_hours"))
    sh = per_station.select(F.col("station").alias("source_station"), F.col("n").alias("source_hours"))
    out = (
        p.join(tk, "target_station", "left")
        .join(sk, "source_station", "left")
        .join(th, "target_station", "left")
        .join(sh, "source_station", "left")
        .join(per_pair, "pair_id", "left")
    )
    out = out.select(
        "pair_id",
        F.coalesce("target_known", F.lit(False)).alias("target_known"),
        F.coalesce("source_known", F.lit(False)).alias("source_known"),
        (F.col("target_station") == F.col("source_station")).alias("same_station"),
        F.coalesce("target_hours", F.lit(0)).cast("bigint").alias("target_hours"),
        F.coalesce("source_hours", F.lit(0)).cast("bigint").alias("source_hours"),
        F.coalesce("paired_hours", F.lit(0)).cast("bigint").alias("paired_hours"),
        F.col("duplicate_of").cast("bigint").alias("duplicate_of"),
    )
    return out.withColumn(
        "usable",
        F.col("target_known") & F.col("source_known") & ~F.col("same_station") & (F.col("paired_hours") > 0),
    )


def compare_yearly(target_days: DataFrame, source_days: DataFrame, pairs: DataFrame) -> DataFrame:
    """Target and source yearly counts side by side per (pair_id, year), 0 where absent.

    ``target_days`` is keyed by pair_id, ``source_days`` by station; the
    source counts are attached to every pair naming that station.
    """
    src = source_days.join(
        pairs.select("pair_id", F.col("source_station").alias("station")), "station"
    ).select("pair_id", "year", F.col("days").alias("source_days"))
    tgt = target_days.select("pair_id", "year", F.col("days").alias("target_days"))
    both = tgt.join(src, ["pair_id", "year"], "full").na.fill(0, ["target_days", "source_days"])
    return both.where((F.col("target_days") > 0) | (F.col("source_days") > 0)).select(
        "pair_id", "year", F.col("target_days").cast("bigint"), F.col("source_days").cast("bigint")
    )


def counts_long(compare: DataFrame) -> DataFrame:
    """Side-by-side yearly counts -> one row per (pair_id, year, series)."""
    return compare.unpivot(["pair_id", "year"], ["target_days", "source_days"], "series", "days").select(
        "pair_id",
        "year",
        F.when(F.col("series") == "target_days", F.lit("target")).otherwise(F.lit("source")).alias("series"),
        F.col("days").cast("bigint"),
    )

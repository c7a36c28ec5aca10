"""Estimating short-record stations and asking heat questions of the result.

Each pair (target, source) of ``station_pairs`` yields an estimated history
of the target from its long-record neighbour; the estimated-plus-observed
overlay is the history the heat reports of this module run on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.operators import checks, corrections, extremes, summaries, trend_test
from swelter.operators import stations as station_ops
from swelter.operators.hourly import clean_hourly_from_deduped
from swelter.operators.joins import row_bound
from swelter.plans.heat_jobs import neighbour_candidates
from swelter.plans.ingest_jobs import checked_readings
from swelter.plans.warehouse import warehouse_for

# Year and month of the hour-of-day gap profile.
GAP_YEAR, GAP_MONTH = 2018, 7
# Day of the two-station hourly profile.
PROFILE_DAY = dt.date(2019, 7, 2)
OVERLAY_DAY_THRESHOLDS = (90, 100, 105)
OVERLAY_HOUR_THRESHOLDS = (90, 103)
OVERLAY_MONTH_THRESHOLD = 103
# Whole-degree thresholds of the overlay threshold sweep (both included).
SWEEP_RANGE = (80, 110)


def paired_station_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target-minus-source hourly differences of every pair in its training period."""
    return station_ops.paired_diff(warehouse_for(spark, source_dir).paired())


def diurnal_bias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean target-minus-source offset per pair, month of year and hour of day."""
    return warehouse_for(spark, source_dir).bias()


def offset_stability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread of the yearly month-by-hour temperature and dew-point offsets of every pair."""
    return station_ops.offset_stability(warehouse_for(spark, source_dir).offset_cells())


def estimate_station_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source's whole history shifted by the pair's offset; written as a table."""
    return warehouse_for(spark, source_dir).estimate().drop("observed")


def verify_estimate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean estimate error against real observations per pair, year and month."""
    wh = warehouse_for(spark, source_dir)
    return station_ops.verify(wh.target_obs(), wh.estimated_observed_hours())


def overlay_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate plus real observations per pair, exact copies merged; written sorted."""
    return warehouse_for(spark, source_dir).overlay()


def gap_filled_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """One hourly history per pair: observed where present, estimated elsewhere."""
    wh = warehouse_for(spark, source_dir)
    return station_ops.gap_filled(wh.estimated_hours(), wh.target_obs())


def hourly_gap_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean target-minus-source heat index per hour of day in July 2018."""
    wh = warehouse_for(spark, source_dir)
    return station_ops.hourly_gap_profile(wh.hourly(), wh.pairs(), GAP_YEAR, GAP_MONTH, wh.n_pairs())


def day_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour-by-hour heat index and temperature of target and source on 2019-07-02."""
    wh = warehouse_for(spark, source_dir)
    return station_ops.day_profile(wh.hourly(), wh.pairs(), PROFILE_DAY, wh.n_pairs())


def estimate_residual_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training-hour residuals of the estimate per pair, month and hour (about 0)."""
    wh = warehouse_for(spark, source_dir)
    return station_ops.residual_check(wh.paired(), wh.estimated_observed_hours())


def estimate_holdout_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors and hot days of the estimate in each year, learned from the pair's other years."""
    wh = warehouse_for(spark, source_dir)
    return checks.holdout_check(wh.paired(), wh.offset_cells())


def offset_break_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The month in which each pair's temperature gap shifted most."""
    return checks.offset_breaks(station_ops.paired_diff(warehouse_for(spark, source_dir).paired()))


def corrected_station_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly target rows without suspect readings and without jumps from moved or replaced sensors."""
    wh = warehouse_for(spark, source_dir)

    def sound_hours() -> DataFrame:
        sound = checked_readings(wh).where(~F.col("suspect")).select("station", "valid", F.to_date("valid").alias("date"), "temp_f", "dew_f")
        return clean_hourly_from_deduped(sound)

    hourly = wh.materialize("sound_hourly", sound_hours, partition_by=("year",), sort_within=("station", "date", "hour"))
    gaps = checks.monthly_gaps(station_ops.paired_diff(station_ops.paired_rows(hourly, wh.pairs(), wh.n_pairs())))
    levels = wh.materialize("level_corrections", lambda: corrections.level_corrections(gaps))
    return corrections.corrected_history(hourly, wh.pairs(), levels, wh.n_pairs())


def neighbourhood_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each short-record station's hourly history, estimated from all its long-record neighbours together.

    Near neighbours weigh more, by the inverse square of their distance.
    """
    wh = warehouse_for(spark, source_dir)

    def neighbour_pairs() -> DataFrame:
        near = neighbour_candidates(spark, source_dir)
        no_bound = F.lit(None).cast("date")
        return near.select(
            F.xxhash64("target_station", "source_station").alias("pair_id"), "target_station", "source_station",
            no_bound.alias("train_from"), no_bound.alias("train_to"), F.pow(F.greatest("distance_km", F.lit(1.0)), -2).alias("weight"),
        )

    pairs = wh.materialize("neighbour_pairs", neighbour_pairs)
    n_pairs = row_bound(pairs)
    paired = station_ops.paired_rows(wh.hourly(), pairs, n_pairs)
    bias = wh.materialize("neighbour_bias", lambda: station_ops.diurnal_bias(station_ops.paired_diff(paired)))
    # All estimates of an hour come from rows of that hour, so the tasks that make them can also combine them.
    hours = station_ops.in_tasks_of_days(wh.hourly(), pairs, n_pairs, keys=("date", "hour"))
    return station_ops.combined_estimate(station_ops.estimate(hours, pairs, bias, n_pairs), pairs, n_pairs)


def monthly_heat_trend_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Has each month of year grown hotter, station by station, beyond what chance gives among so many?"""
    wh = warehouse_for(spark, source_dir)
    observed = trend_test.monthly_trends(wh.hourly(), "observed", "station")
    return trend_test.with_adjusted_p(observed.unionByName(trend_test.monthly_trends(wh.combined_hours(), "combined", "pair_id")))


def pair_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pair: stations known and distinct, hours of each, shared training hours, duplicates."""
    wh = warehouse_for(spark, source_dir)
    return station_ops.pair_validation(wh.pairs(), wh.stations(), wh.hourly(), wh.paired())


def overlay_all_day_above(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days per pair and year whose overlay heat index never fell below 80."""
    return extremes.all_day_above(warehouse_for(spark, source_dir).combined_hours(), keys=("pair_id",), strict=True)


def compare_all_day_above(spark: SparkSession, source_dir: str) -> DataFrame:
    """Never-cool days per year: overlay target beside its source, 0 where absent."""
    wh = warehouse_for(spark, source_dir)
    target = extremes.all_day_above(wh.combined_hours(), keys=("pair_id",), strict=True)
    source = extremes.all_day_above(wh.hourly())
    return station_ops.compare_yearly(target, source, wh.pairs())


def yearly_counts_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """The side-by-side never-cool counts as one row per pair, year and series."""
    return station_ops.counts_long(compare_all_day_above(spark, source_dir))


def overlay_exceedance_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days per pair and year at or above 90, 100 and 105 in the overlay."""
    overlay = warehouse_for(spark, source_dir).combined_hours()
    return extremes.exceedance_days(overlay, OVERLAY_DAY_THRESHOLDS, keys=("pair_id",))


def overlay_threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days per pair and year at every whole-degree threshold from 80 to 110 in the overlay.

    The threshold-versus-days curve of each target's estimated-plus-observed
    history, zeros kept; a date counts once however many of its rows qualify.
    """
    overlay = warehouse_for(spark, source_dir).combined_hours()
    return extremes.threshold_sweep(overlay, *SWEEP_RANGE, keys=("pair_id",))


def overlay_mean_exceedance_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average overlay days per year at or above each threshold."""
    return extremes.mean_exceedance_days(overlay_exceedance_days(spark, source_dir), keys=("pair_id",))


def overlay_exceedance_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlay rows per pair and year at or above 90 and 103 (both copies count)."""
    overlay = warehouse_for(spark, source_dir).combined_hours()
    return extremes.exceedance_hours(overlay, OVERLAY_HOUR_THRESHOLDS, keys=("pair_id",))


def overlay_exceedance_hours_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlay rows per pair, year and month at or above 103."""
    overlay = warehouse_for(spark, source_dir).combined_hours()
    hours = extremes.exceedance_hours(overlay, (OVERLAY_MONTH_THRESHOLD,), keys=("pair_id",), by_month=True)
    return hours.select("pair_id", "year", "month", "hours")


def overlay_month_mean_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean July and August overlay heat index per pair and year."""
    return extremes.month_mean_trend(warehouse_for(spark, source_dir).combined_hours(), keys=("pair_id",))


def daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily mean and maximum of the four measures over the overlay (NULL-propagating)."""
    return summaries.summary_stats(warehouse_for(spark, source_dir).combined_hours(), ["pair_id"], ["date"])


def monthly_climatology(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and maximum per month of year, all years pooled, over the overlay."""
    return summaries.summary_stats(warehouse_for(spark, source_dir).combined_hours(), ["pair_id"], ["month"])


def year_month_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and maximum per year and month over the overlay."""
    return summaries.summary_stats(warehouse_for(spark, source_dir).combined_hours(), ["pair_id"], ["year", "month"])


def overlay_days_over_daily_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days per pair and year whose strict daily maximum heat index reached 90."""
    return summaries.days_over_daily_max(daily_summary(spark, source_dir), ["pair_id"])


def null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlay dates with some row lacking relative humidity."""
    return summaries.null_humidity_days(warehouse_for(spark, source_dir).combined_hours(), ["pair_id"])

"""Everything at once: every table, report and extract, and the series behind the published charts.

Results go to the folder of the source's reports, which stays the same when new
raw files arrive: a rerun replaces what readers find there.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.operators import extremes
from swelter.operators.trend import trend_bands, trend_smooth
from swelter.plans import heat_jobs, ingest_jobs, pair_jobs, update_jobs
from swelter.plans.warehouse import StationWarehouse, warehouse_for

SERIES_KEYS = ["series", "history", "subject"]
# Reports received from this moment on were not part of the published figures.
PUBLISHED_AT = dt.datetime(2019, 7, 31)

# Jobs that store a table or an extract themselves; each builds on the ones before it.
TABLES = [
    ingest_jobs.ingest_observations,
    ingest_jobs.quarantine_bad_readings,
    ingest_jobs.harmonise_legacy_readings,
    ingest_jobs.dedupe_readings,
    ingest_jobs.suspect_readings,
    ingest_jobs.clean_station_hourly,
    pair_jobs.diurnal_bias,
    pair_jobs.estimate_station_history,
    pair_jobs.overlay_estimate,
    update_jobs.merge_observation_updates,
    update_jobs.refresh_hourly_with_updates,
    update_jobs.clean_updates_hourly,
    heat_jobs.monthly_means_extract,
    heat_jobs.event_window_extract,
    heat_jobs.date_range_extract,
    heat_jobs.since_date_extract,
]

# Jobs whose result is stored as a report here.
REPORTS = [
    ingest_jobs.legacy_overlap_conflicts,
    ingest_jobs.reading_heat_index,
    heat_jobs.exceedance_days,
    heat_jobs.exceedance_days_year_range,
    heat_jobs.heat_index_threshold_sweep,
    heat_jobs.daily_heat_extremes,
    heat_jobs.local_time_day_extremes,
    heat_jobs.regional_heat_waves,
    heat_jobs.exceedance_hours,
    heat_jobs.exceedance_hours_month,
    heat_jobs.mean_exceedance_days,
    heat_jobs.all_day_above,
    heat_jobs.month_mean_trend,
    heat_jobs.hot_days,
    heat_jobs.hot_day_streaks,
    heat_jobs.heat_record_days,
    heat_jobs.station_heat_ranking,
    heat_jobs.network_hot_days_by_year,
    heat_jobs.station_record_span,
    heat_jobs.coverage_by_month,
    heat_jobs.neighbour_candidates,
    heat_jobs.trend_smooth,
    heat_jobs.recent_hot_stretches,
    pair_jobs.pair_validation,
    pair_jobs.paired_station_diff,
    pair_jobs.offset_stability,
    pair_jobs.gap_filled_hourly,
    pair_jobs.corrected_station_history,
    pair_jobs.neighbourhood_estimate,
    pair_jobs.monthly_heat_trend_test,
    pair_jobs.estimate_residual_check,
    pair_jobs.yearly_counts_long,
    pair_jobs.overlay_threshold_sweep,
    pair_jobs.verify_estimate_monthly,
    pair_jobs.estimate_holdout_check,
    pair_jobs.offset_break_check,
    pair_jobs.hourly_gap_profile,
    pair_jobs.day_profile,
    pair_jobs.compare_all_day_above,
    pair_jobs.overlay_exceedance_days,
    pair_jobs.overlay_mean_exceedance_days,
    pair_jobs.overlay_all_day_above,
    pair_jobs.overlay_exceedance_hours,
    pair_jobs.overlay_exceedance_hours_month,
    pair_jobs.overlay_month_mean_trend,
    pair_jobs.daily_summary,
    pair_jobs.monthly_climatology,
    pair_jobs.year_month_summary,
    pair_jobs.overlay_days_over_daily_max,
    pair_jobs.null_audit,
    update_jobs.update_impact_hours,
]

# Reports stored at the same time: each is small, so one alone leaves executors idle.
REPORTS_AT_ONCE = 4


def heat_series(hourly: DataFrame, history: str, subject: str, strict: bool = False) -> DataFrame:
    """Every published yearly figure of one kind of history: ``series, history, subject, year, value``.

    ``subject`` is the column that tells the histories of ``hourly`` apart. With
    ``strict`` a day with an undefined heat index never counts as never cool.
    """
    keys = (subject,)
    days = extremes.exceedance_days(hourly, pair_jobs.OVERLAY_DAY_THRESHOLDS, keys)
    hours = extremes.exceedance_hours(hourly, pair_jobs.OVERLAY_HOUR_THRESHOLDS, keys)
    means = extremes.month_mean_trend(hourly, keys).unpivot(
        [subject, "year"], ["july_mean_hi", "august_mean_hi"], "series", "value"
    )
    parts = [
        days.select(F.concat(F.lit("days_"), "threshold").alias("series"), subject, "year", F.col("days").alias("value")),
        hours.select(F.concat(F.lit("hours_"), "threshold").alias("series"), subject, "year", F.col("hours").alias("value")),
        extremes.all_day_above(hourly, keys=keys, strict=strict).select(
            F.lit("never_below_80").alias("series"), subject, "year", F.col("days").alias("value")
        ),
        means,
    ]
    return reduce(DataFrame.unionByName, [
        part.select(
            "series",
            F.lit(history).alias("history"),
            F.col(subject).cast("string").alias("subject"),
            "year",
            F.col("value").cast("double").alias("value"),
        )
        for part in parts
    ])


def heat_values(hourly: DataFrame, combined: DataFrame) -> DataFrame:
    """The yearly heat figures of all observed and all combined histories."""
    observed = heat_series(hourly, "observed", "station")
    return observed.unionByName(heat_series(combined, "combined", "pair_id", strict=True))


def published_heat_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every yearly heat figure behind the published charts with its trend line, as one stored table."""
    wh = warehouse_for(spark, source_dir)
    return wh.publish("published_heat_series", lambda: trend_smooth(heat_values(wh.hourly(), wh.overlay()), SERIES_KEYS, "year", "value"))


def published_trend_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every published figure with its trend line and the 95 % confidence band around that line."""
    return trend_bands(published_heat_series(spark, source_dir), SERIES_KEYS, "year", "value")


def published_figures_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every yearly heat figure as it stood on the day of publication, beside today's.

    The earlier figures come from the same jobs over the reports received by then.
    """
    wh = warehouse_for(spark, source_dir)
    day = PUBLISHED_AT.strftime("%Y-%m-%d")
    then = StationWarehouse(spark, source_dir, wh.path(f"as-of-{day}"), kept_dir=f"{wh.kept_dir}/as-of-{day}", received_before=PUBLISHED_AT)
    keys = [*SERIES_KEYS, "year"]
    # Several figures come from the combined hours. The heat index, in whole degrees, is all they need and takes little room.
    combined = then.store(then.combined_hours().select("pair_id", "date", "year", "month", "hi"))
    earlier = heat_values(then.hourly(), combined).select(*keys, F.col("value").alias("published_value"))
    current = published_heat_series(spark, source_dir).select(*keys, F.col("value").alias("current_value"))
    return earlier.join(current, keys, "full").select(*keys, "published_value", "current_value")


PUBLISHED = [published_heat_series, published_trend_bands, published_figures_as_of]


def full_history_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every table, extract and report; return one row per job with the rows it stored."""
    wh = warehouse_for(spark, source_dir)

    def stored_report(job) -> int:
        return wh.publish(job.__name__, lambda: job(spark, source_dir)).count()

    counts = [(job.__name__, job(spark, source_dir).count()) for job in TABLES]
    counts += [(job.__name__, job(spark, source_dir).count()) for job in PUBLISHED]
    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        counts += zip([job.__name__ for job in REPORTS], pool.map(stored_report, REPORTS))
    rows = [(step, name, n) for step, (name, n) in enumerate(counts, start=1)]
    return spark.createDataFrame(rows, "step int, job string, n_rows bigint").orderBy("step")

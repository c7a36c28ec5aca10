"""Physical plans: the shapes the jobs are designed for."""

from __future__ import annotations

from swelter.operators.hourly import clean_hourly
from swelter.operators.readings import harmonise, ingest_feed
from swelter.plans.warehouse import StationWarehouse
from swelter.operators import stations as S
from swelter.sources.readers import read_raw


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_shuffles_once_and_stays_in_the_jvm(spark, small_dir):
    readings = harmonise(
        ingest_feed(read_raw(spark, small_dir, "observations")), read_raw(spark, small_dir, "legacy_observations")
    )
    text = plan(clean_hourly(readings))
    assert text.count("Exchange") == 1
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_offsets_are_broadcast_and_year_filters_prune(spark, small_dir):
    wh = StationWarehouse(spark, small_dir, f"{spark.sparkContext.getCheckpointDir()}/wh-plans")
    est = S.estimate(wh.hourly(), wh.pairs(), wh.bias(), wh.n_pairs())
    assert "BroadcastHashJoin" in plan(est)
    pruned = wh.hourly().where("year > 1980 AND year < 2013")
    text = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in text


def test_local_day_offsets_are_broadcast_and_hourly_columns_pruned(spark, small_dir):
    from swelter.plans import heat_jobs

    text = plan(heat_jobs.local_time_day_extremes(spark, small_dir))
    assert "BroadcastHashJoin" in text
    hourly_scan = [line for line in text.splitlines() if "ReadSchema" in line and "hi:double" in line]
    assert hourly_scan and all("temp:double" not in line and "dew:double" not in line for line in hourly_scan)


def test_pairing_leaves_the_source_hours_in_their_buckets(spark, small_dir):
    wh = StationWarehouse(spark, small_dir, f"{spark.sparkContext.getCheckpointDir()}/wh-buckets")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with tables too large to broadcast
    try:
        text = plan(wh.paired())
        shuffled = plan(S.paired_rows(wh.hourly(), wh.pairs(), wh.n_pairs()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "Bucketed: true" in text or "SelectedBucketsCount" in text
    assert text.count("Exchange hashpartitioning") == 1 and shuffled.count("Exchange hashpartitioning") == 2
    stored, derived = wh.paired(), S.paired_rows(wh.hourly(), wh.pairs(), wh.n_pairs())
    assert stored.count() > 0 and stored.exceptAll(derived).isEmpty() and derived.exceptAll(stored).isEmpty()


def test_estimates_of_a_neighbourhood_are_combined_where_they_are_made(spark, small_dir):
    from swelter.plans import pair_jobs

    assert "hashpartitioning(target_station" not in plan(pair_jobs.neighbourhood_estimate(spark, small_dir))

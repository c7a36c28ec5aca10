"""Streaming jobs: the clean hourly table and heat reports kept current.

Each job reads ``observations`` as a stream of report files, processes what
has arrived (``availableNow``) and returns its table. Running a job again
resumes from its checkpoint and only folds in files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swelter.plans.warehouse import warehouse_for
from swelter.streaming.report_stream import QUARANTINE_SCHEMA, ReportStream, run_quarantine_stream


def _file_source(source_dir: str) -> dict:
    # The table is a file inside the folder; the folder is the source's base.
    return {"basePath": source_dir}


def _stream_path(source_dir: str, name: str) -> str:
    """The table as a file-name pattern (a glob), as the file source expects
    when it reads one file of a folder."""
    return f"{source_dir.rstrip('/')}/{{{name}.parquet}}"


def report_stream(spark: SparkSession, source_dir: str) -> ReportStream:
    """The report stream over ``observations`` with the old layout as static input."""
    wh = warehouse_for(spark, source_dir)
    return ReportStream(
        spark,
        _stream_path(source_dir, "observations"),
        wh.raw("legacy_observations"),
        f"{wh.kept_dir}/stream",
        source_options=_file_source(source_dir),
    )


def stream_clean_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean hourly table maintained from the report stream, late reports included."""
    stream = report_stream(spark, source_dir)
    stream.run()
    return stream.hourly()


def stream_exceedance_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly days at or above each threshold, kept current from the report stream."""
    stream = report_stream(spark, source_dir)
    stream.run()
    return stream.exceedance()


def stream_hot_day_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert per station-day reaching heat index 90, with its first such hour."""
    stream = report_stream(spark, source_dir)
    stream.run()
    return stream.alerts()


def stream_quarantine_bad_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unparseable temperature / dew point text of arriving reports, appended exactly once."""
    wh = warehouse_for(spark, source_dir)
    # Like all stream tables in a folder that depends on the source alone, not on its files.
    out = f"{wh.kept_dir}/stream_quarantine/table"
    run_quarantine_stream(
        spark,
        _stream_path(source_dir, "observations"),
        out,
        f"{wh.kept_dir}/stream_quarantine/_progress",
        source_options=_file_source(source_dir),
    )
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(out)

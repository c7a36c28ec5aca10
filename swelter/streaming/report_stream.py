"""Keeping the hourly table and heat reports current from a stream of reports.

Reports arrive as files of the feed layout. ``ReportStream`` reads them with
Structured Streaming and, in each micro-batch (``foreachBatch``), upserts:

* ``readings``: the kept usable reading per (station, valid) under the same
  precedence as the batch jobs (old layout, earliest arrival, lowest
  values). The old layout is static; it seeds this table before the first
  batch.
* ``hourly``: hourly means of the station-days the batch touched; an hour whose
  readings now include one without humidity is gone.
* ``daily``: highest heat index and first hour at or above 90 of those days. Its
  days with such an hour are the alerts; a day that no longer reaches 90 has none.
* ``exceedance``: days per (station, year, threshold), recounted from ``daily``
  for the touched station-years; counts that drop to zero disappear.

A batch writes only the station-days and station-years it touches, however old they are, and
all four tables switch to their new state at once (see
``swelter.sources.day_tables``). A stop at any moment leaves the tables of the last
finished batch. Every new state is a pure function of the previous one and the batch, so a
batch replayed after a failure or a restart leaves the same rows. Progress is
tracked in the query's checkpoint location; a restart resumes after the last
committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swelter.operators import extremes
from swelter.operators.hourly import HOURLY_COLUMNS, READINGS_OF_A_LOT, clean_hourly_from_deduped, in_lots
from swelter.operators.readings import FEED, ingest_feed, ingest_legacy, keep_first, quarantine_feed, usable
from swelter.sources import schemas
from swelter.sources.day_tables import DayTables

TABLES = {
    "readings": "station string, valid timestamp_ntz, date date, temp_f double, dew_f double, source string, received_at timestamp_ntz, year int",
    "daily": "station string, date date, max_hi double, first_alert_hour int, year int",
    # ``date`` is the first day of the year counted.
    "exceedance": "station string, date date, threshold int, days bigint, year int",
}


class ReportStream:
    """Tables kept current under ``root`` from report files at ``source_path``."""

    def __init__(
        self,
        spark: SparkSession,
        source_path: str,
        legacy: DataFrame | None,
        root: str,
        source_options: dict | None = None,
    ):
        self.spark = spark
        self.source_path = source_path
        self.source_options = dict(source_options or {})
        self.legacy = legacy
        self.root = root.rstrip("/")
        layouts = {name: T.StructType.fromDDL(ddl) for name, ddl in TABLES.items()} | {"hourly": schemas.HOURLY}
        orders = {"readings": ("station", "valid"), "hourly": ("station", "date", "hour")}
        self.tables = DayTables(spark, f"{self.root}/tables", layouts, orders)

    @property
    def checkpoint_path(self) -> str:
        return f"{self.root}/_progress"

    # -- results ---------------------------------------------------------
    def hourly(self) -> DataFrame:
        return self.tables.read("hourly").select(*HOURLY_COLUMNS)

    def exceedance(self) -> DataFrame:
        return self.tables.read("exceedance").select("station", "year", "threshold", "days")

    def alerts(self) -> DataFrame:
        return self.tables.read("daily").where("first_alert_hour IS NOT NULL").select("station", "date", "first_alert_hour")

    # -- batches -----------------------------------------------------------
    def seed(self) -> None:
        """Start the tables with the static old layout, once."""
        if "readings" not in self.tables.state()["tables"]:
            old = self.spark.createDataFrame([], schemas.READINGS) if self.legacy is None else ingest_legacy(self.legacy)
            self._fold_in(usable(old))

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Fold one micro-batch of raw feed rows into every table."""
        self._fold_in(usable(ingest_feed(batch).withColumn("source", F.lit(FEED))))

    def _fold_in(self, arrived: DataFrame) -> None:
        tables, state = self.tables, self.tables.state()
        best = keep_first(arrived, with_arrival=True).withColumn("date", F.to_date("valid")).checkpoint(eager=True)
        days = tables.write_days(best)
        if not days.count and state["tables"]:
            return

        def current(name: str) -> DataFrame:
            return days.of(tables.read(name, state))

        both = current("readings").drop("year").unionByName(best)
        # Up to four reports an hour are usual.
        lots_a_year = 96 * days.count // (len(days.years) or 1) // READINGS_OF_A_LOT + 1
        merged = keep_first(in_lots(both, lots_a_year), extra_keys=("date", "lot"), with_arrival=True).withColumn("year", F.year("date"))
        tables.change(state, "readings", merged, days)
        tables.change(state, "hourly", clean_hourly_from_deduped(in_lots(current("readings"), lots_a_year)), days)
        hot_hour = F.when(F.col("hi") >= F.lit(float(extremes.HOT)), F.col("hour"))
        daily = current("hourly").groupBy("station", "date", "year").agg(F.max("hi").alias("max_hi"), F.min(hot_hour).alias("first_alert_hour"))
        tables.change(state, "daily", daily, days)

        first_day = F.trunc("date", "year").alias("date")
        years = tables.write_days(days.rows.select("station", first_day))
        heat = tables.read("daily", state).select("station", first_day, F.col("date").alias("day"), "max_hi", "year")
        heat = years.of(heat).select("station", F.col("day").alias("date"), "year", F.col("max_hi").alias("hi"))
        counts = extremes.exceedance_days(heat).withColumn("date", F.make_date("year", F.lit(1), F.lit(1)))
        tables.change(state, "exceedance", counts, years)
        tables.publish(state)

    # -- running -------------------------------------------------------------
    def source(self, max_files_per_trigger: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(schemas.OBSERVATIONS).options(**self.source_options)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.source_path)

    def run(self, max_files_per_trigger: int | None = None, available_now: bool = True):
        """Start the stream; with ``available_now`` process what is there and stop."""
        self.seed()
        writer = (
            self.source(max_files_per_trigger)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint_path)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query


def run_quarantine_stream(
    spark: SparkSession,
    source_path: str,
    out_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    source_options: dict | None = None,
):
    """Append unparseable temperature / dew point text of arriving reports to ``out_path``.

    The Parquet file sink with a checkpoint location is exactly-once: a
    restart after a stop resumes after the last committed batch, and readers
    of ``out_path`` see only committed files. ``source_options`` are passed
    to the file source (for example ``basePath`` when ``source_path`` names
    a single file).
    """
    reader = spark.readStream.schema(schemas.OBSERVATIONS).options(**(source_options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    bad = quarantine_feed(reader.parquet(source_path), "observations")
    writer = bad.writeStream.format("parquet").option("checkpointLocation", checkpoint_path).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start(out_path)
    if available_now:
        query.awaitTermination()
    return query


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("valid", T.TimestampNTZType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("raw_value", T.StringType()),
    ]
)

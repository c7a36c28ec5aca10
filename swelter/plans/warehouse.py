"""Raw tables in, derived tables out: the shared state of the named jobs.

A ``StationWarehouse`` reads the raw tables of one folder and writes the
derived tables every job builds on (typed readings, the clean hourly table,
offsets, estimates, the estimated-plus-observed overlay) under an output
folder. Each derived table is written once per warehouse and read back from
storage by every later job, as a data team materialises a cleaned table
instead of re-cleaning raw reports for every report it runs. Reading the
written table also cuts the lineage: a lost executor re-reads files instead
of replaying the whole chain from raw text.
Only the estimated and combined hours, far more rows than all others, are written
just for the jobs that hand them on; reports make them while they read.

Readings and the hourly table are kept from run to run and follow the raw files
(see ``swelter.sources.intake``). Other writes replace the previous table
(``overwrite``), so a rerun never appends a second copy.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from swelter.functions.aggregates import EXACT_PARTS
from swelter.operators import hourly as hourly_ops
from swelter.operators import readings as readings_ops
from swelter.operators import stations as station_ops
from swelter.operators.joins import row_bound
from swelter.session import output_root
from swelter.sources import schemas
from swelter.sources.intake import DEDUPED, StationFiles, intake_tables, stored_readings, take_in
from swelter.sources.readers import input_version, read_raw, table_path
from swelter.sources.sinks import write_buckets, write_table

# Sums of a pair's hourly differences; ``station`` is the pair's id and ``date`` the first day of a month.
OFFSETS = StructType(
    [
        *[StructField(name, kind) for name, kind in (("station", StringType()), ("date", DateType()), ("pair_id", LongType()), ("hour", IntegerType()), ("n", LongType()))],
        *[StructField(f"{m}_{part}", DecimalType(38, 0) if part == "units" else DoubleType()) for m in station_ops.MEASURES for part in EXACT_PARTS],
        StructField("year", IntegerType()),
    ]
)


class StationWarehouse:
    """Derived tables of the raw tables under ``source_dir``.

    ``out_dir`` holds tables that belong to one state of the raw files, ``kept_dir``
    those that are brought up to date as files come and go, ``reports_dir`` reports.
    With ``received_before`` only feed reports received before that time count.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        out_dir: str,
        reports_dir: str | None = None,
        kept_dir: str | None = None,
        received_before: dt.datetime | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.out_dir = out_dir.rstrip("/")
        self.reports_dir = (reports_dir or f"{self.out_dir}/reports").rstrip("/")
        self.kept_dir = (kept_dir or f"{self.out_dir}/kept").rstrip("/")
        self.received_before = received_before
        self.tables = intake_tables(spark, f"{self.kept_dir}/tables", {"merged": DEDUPED, "refreshed": schemas.HOURLY, "offsets": OFFSETS})
        self._state: dict | None = None
        self._built: set[str] = set()
        self._schemas: dict[str, StructType] = {}
        self._lock = threading.RLock()
        self._source_hours: DataFrame | None = None
        self._n_pairs: int | None = None
        self._pairs_counted = False

    # -- raw inputs ---------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    def pairs(self) -> DataFrame:
        return self.raw("station_pairs")

    def stations(self) -> DataFrame:
        return self.raw("stations")

    def n_pairs(self) -> int | None:
        """Row count of the pair table if small enough to broadcast, else None."""
        with self._lock:
            if not self._pairs_counted:
                self._n_pairs = row_bound(self.pairs())
                self._pairs_counted = True
            return self._n_pairs

    # -- materialisation ----------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def materialize(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
        sort_within: Sequence[str] = (),
        rebuild: bool = False,
        cluster_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``build()`` as table ``name`` once (or again with ``rebuild``), read it back."""
        with self._lock:
            if rebuild or name not in self._built:
                rows = build()
                write_table(rows, self.path(name), partition_by, sort_within, cluster_by=cluster_by)
                self._schemas[name] = rows.schema
                self._built.add(name)
        # The schema is known, so a table without any row reads back too.
        return self.spark.read.schema(self._schemas[name]).parquet(self.path(name))

    def store(self, rows: DataFrame) -> DataFrame:
        """``rows`` written to a new folder and read back, which cuts their lineage."""
        path = self.path(f"steps/{uuid.uuid4().hex}")
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def publish(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Store ``build()`` as report ``name``, replacing the one of earlier inputs, and read it back.

        Reports may be stored at the same time, so the lock is not held meanwhile.
        """
        path = f"{self.reports_dir}/{name}"
        if f"report {name}" not in self._built:
            rows = build()
            write_table(rows, path)
            self._schemas[f"report {name}"] = rows.schema
            self._built.add(f"report {name}")
        return self.spark.read.schema(self._schemas[f"report {name}"]).parquet(path)

    # -- readings and hourly table ---------------------------------------------
    def _station_files(self) -> list[StationFiles]:
        """The feed and the older layout as files to take in."""

        def reader(name: str, typed: Callable[[DataFrame], DataFrame]) -> Callable[[list[str]], DataFrame]:
            def read(paths: list[str]) -> DataFrame:
                rows = self.spark.read.schema(schemas.RAW_TABLES[name]).parquet(*paths)
                return typed(rows if self.received_before is None or name != "observations" else self._in_time(rows))

            return read

        kinds = {
            readings_ops.FEED: ("observations", lambda rows: readings_ops.ingest_feed(rows).withColumn("source", F.lit(readings_ops.FEED))),
            readings_ops.LEGACY: ("legacy_observations", readings_ops.ingest_legacy),
        }
        return [StationFiles(kind, table_path(self.source_dir, name), reader(name, typed)) for kind, (name, typed) in kinds.items()]

    def _in_time(self, observations: DataFrame) -> DataFrame:
        return observations.where(F.col("received_at") < F.lit(self.received_before))

    def state(self) -> dict:
        """The list of stored tables that contains the files at hand; files not seen yet are taken in first."""
        with self._lock:
            if self._state is None:
                take_in(self.tables, self._station_files())
                self._state = self.tables.state()
            return self._state

    def update_files(self) -> str:
        """A text that changes when the files of the re-download do."""
        return input_version(self.spark, self.source_dir, ("observation_updates",))

    def change_tables(self, note: str, basis: object, change: Callable[[dict], None]) -> dict:
        """Run ``change`` on the list of stored tables and publish it, unless that was done for the same ``basis``."""
        with self._lock:
            state = self.state()
            if state["notes"].get(note) != basis:
                change(state)
                state["notes"][note] = basis
                self.tables.publish(state)
                self._state = self.tables.state()
            return self._state

    def typed_feed(self) -> DataFrame:
        """Typed readings of the live feed: every row, text parsed."""
        return stored_readings(self.tables, self.state()).where(F.col("source") == readings_ops.FEED)

    def readings(self) -> DataFrame:
        """Feed and old-layout readings appended in one table."""
        return stored_readings(self.tables, self.state()).select(*readings_ops.READING_COLUMNS)

    def deduped(self) -> DataFrame:
        """One usable reading per (station, valid)."""
        return self.tables.read("deduped", self.state()).select(*readings_ops.DEDUPED_COLUMNS)

    def hourly(self) -> DataFrame:
        """The clean hourly table, partitioned by year, sorted by station, date, hour.

        Kept from run to run: only the station-days of new, changed or lost files are derived anew.
        """
        return self.tables.read("hourly", self.state()).select(*hourly_ops.HOURLY_COLUMNS)

    def daily(self) -> DataFrame:
        """Heat extremes of each station-day and its hours at or above each threshold, kept like the hourly table."""
        return self.tables.read("daily", self.state())

    # -- derived tables -----------------------------------------------------
    def source_hours(self) -> DataFrame:
        """Hourly rows of the stations that stand in for others, in buckets of the keys on which pairs meet.

        Several jobs pair stations; the hours are shuffled once for all of them.
        """
        with self._lock:
            if self._source_hours is None:
                rows = station_ops.used_source_rows(self.hourly(), self.pairs(), self.n_pairs())
                self._source_hours = write_buckets(rows, self.path("source_hours"), station_ops.MEETING_KEYS)
            return self._source_hours

    def paired(self) -> DataFrame:
        """Target and source hourly rows of each pair in its training period."""
        return station_ops.paired_rows(self.hourly(), self.pairs(), self.n_pairs(), self.source_hours())

    def offset_cells(self) -> DataFrame:
        """Sums of each pair's hourly differences by month and hour, kept from run to run.

        When only some station-days of the hourly table have changed, only the months
        of pairs that they belong to are added up again.
        """
        hourly = self.state()["tables"]["hourly"]
        pairs = input_version(self.spark, self.source_dir, ("station_pairs",))

        def change(state: dict) -> None:
            before = state["notes"].get("offsets") or [None, []]
            known = len(before[1])
            days = None
            if before[0] == pairs and known and hourly[:known] == before[1]:
                changed = self.tables.read_days(hourly[known:])
                members = self.pairs().select(F.col("pair_id").cast("string").alias("pair"), F.explode(F.array("target_station", "source_station")).alias("station"))
                days = self.tables.write_days(changed.join(members, "station").select(F.col("pair").alias("station"), F.trunc("date", "month").alias("date")))
            rows = self.hourly() if days is None else self.hourly().where(F.col("year").isin([y for y in days.years if y is not None]))
            diff = station_ops.paired_diff(station_ops.paired_rows(rows, self.pairs(), self.n_pairs()))
            name, month = F.col("pair_id").cast("string").alias("station"), F.trunc("date", "month")
            if days is not None:
                wanted = days.rows.select(F.col("station").cast("bigint").alias("pair_id"), F.col("date").alias("__month"))
                diff = diff.withColumn("__month", month).join(wanted, ["pair_id", "__month"], "left_semi")
            cells = station_ops.offset_cells(diff).select("*", name, F.year("date").alias("year"))
            self.tables.change(state, "offsets", cells.select(*OFFSETS.names), days)

        return self.tables.read("offsets", self.change_tables("offsets", [pairs, hourly], change))

    def bias(self) -> DataFrame:
        """Month-by-hour offsets of every pair (at most 288 rows per pair)."""
        return self.materialize("bias", lambda: station_ops.bias_from_cells(self.offset_cells()))

    def estimate(self) -> DataFrame:
        """Each pair's estimated target history, sorted by pair, date and hour within files, each with whole days."""
        return self.materialize("overlay/origin=estimated", self._estimated, sort_within=("pair_id", "date", "hour"))

    def _estimated(self, marked: bool = True) -> DataFrame:
        """The estimate, not stored; if ``marked``, with the column ``observed``."""
        hours = station_ops.with_observed_pairs(self.hourly(), self.pairs(), self.n_pairs()) if marked else self.hourly()
        hours = station_ops.in_tasks_of_days(hours, self.pairs(), self.n_pairs())
        return station_ops.estimate(hours, self.pairs(), self.bias(), self.n_pairs())

    def estimated_hours(self) -> DataFrame:
        """The rows of ``estimate`` for a report: read if they are stored, else made as the report goes over them.

        A source that serves many pairs makes more estimates than all other tables have rows,
        so they are not stored only to be summed up.
        """
        return self.estimate() if "overlay/origin=estimated" in self._built else self._estimated()

    def estimated_observed_hours(self) -> DataFrame:
        """``estimated_hours`` in which the target was observed; the others are not made for them."""
        if "overlay/origin=estimated" in self._built:
            return self.estimate().where("observed")
        return station_ops.estimate_observed(self.hourly(), self.pairs(), self.bias(), self.n_pairs())

    def target_obs(self) -> DataFrame:
        """Each pair's target observations in the history layout."""
        return station_ops.target_history(self.hourly(), self.pairs(), self.n_pairs())

    def overlay(self) -> DataFrame:
        """Estimate plus observations per pair, exact copies merged; sorted by pair, date, hour within files.

        The table's folder holds the estimate, which is stored once, and beside it the observations.
        """

        def stored(rows: DataFrame) -> DataFrame:
            return self.materialize(
                "overlay/origin=observed", lambda: rows, cluster_by=("pair_id", "date"), sort_within=("pair_id", "date", "hour")
            )

        return station_ops.overlay(self.estimate(), self.target_obs(), stored)

    def combined_hours(self) -> DataFrame:
        """The rows of ``overlay`` for a report: read if they are stored, else made as the report goes over them."""
        if "overlay/origin=observed" in self._built:
            return self.overlay()
        if "overlay/origin=estimated" in self._built:
            return station_ops.overlay(self.estimate(), self.target_obs())
        return station_ops.overlay(self._estimated(marked=False), self.target_obs(), met=self.estimated_observed_hours())


_WAREHOUSES: dict[tuple[str, str, str], StationWarehouse] = {}
_REGISTRY_LOCK = threading.Lock()


def warehouse_for(spark: SparkSession, source_dir: str) -> StationWarehouse:
    """The session's warehouse for ``source_dir`` (one per session, folder and state of its files).

    Once a raw table's files have changed, a new warehouse takes in the changed
    files and derives pair tables and reports anew. Those tables go to a folder of
    that state under ``<spark.checkpoint.dir>/swelter``; readings, the hourly table
    and reports to folders that all states of ``source_dir`` share.
    """
    root = output_root(spark)
    version = input_version(spark, source_dir)
    key = (spark.sparkContext.applicationId, root, f"{source_dir.rstrip('/')} {version}")
    with _REGISTRY_LOCK:
        wh = _WAREHOUSES.get(key)
        if wh is None:
            state, source = (hashlib.sha1(k.encode("utf-8")).hexdigest()[:12] for k in (key[2], source_dir.rstrip("/")))
            wh = StationWarehouse(spark, source_dir, f"{root}/tables-{state}", f"{root}/reports-{source}", f"{root}/kept-{source}")
            _WAREHOUSES[key] = wh
        return wh

"""Taking in station files: only new ones are parsed, and only their station-days are derived anew.

The typed readings of every file are kept with a key made of the file's path, size
and time of change. A record of the keys at hand stands beside the tables and is
published together with them. When files come, change or go, the new keys are parsed, and the
station-days of new and lost keys are reduced to one reading per time and averaged
again. Everything else stays as it is, so the result equals a fresh load.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swelter.operators.extremes import daily_heat
from swelter.operators.hourly import READINGS_OF_A_LOT, clean_hourly_from_deduped, in_lots
from swelter.operators.joins import broadcast_if_bounded, row_bound
from swelter.operators.readings import READING_COLUMNS, keep_first, usable
from swelter.sources import schemas
from swelter.sources.day_tables import MOST_PARTS, DayTables

FILE_READINGS = T.StructType([*schemas.READINGS.fields, T.StructField("date", T.DateType()), T.StructField("file_key", T.LongType()), T.StructField("year", T.IntegerType())])
DEDUPED = T.StructType([f for f in schemas.READINGS.fields if f.name in ("station", "valid", "temp_f", "dew_f", "source")] + FILE_READINGS.fields[-3:-2] + FILE_READINGS.fields[-1:])
RECORD = "source string, path string, file_key long"
TABLES = {"readings": FILE_READINGS, "deduped": DEDUPED, "hourly": schemas.HOURLY, "daily": schemas.DAILY}
ORDERS = {"deduped": ("station", "valid"), "hourly": ("station", "date", "hour")}


class StationFiles(NamedTuple):
    """One kind of input files: where they lie, and how a list of them is read into typed readings.

    ``read`` must keep the hidden column ``_metadata`` of the files' reader.
    """

    name: str
    path: str
    read: Callable[[list[str]], DataFrame]


def file_key() -> Column:
    """Names one state of a file; needs the reader's ``_metadata``."""
    return F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")


def intake_tables(spark: SparkSession, root: str, more: dict[str, T.StructType] | None = None) -> DayTables:
    """The tables that an intake keeps under ``root``, and ``more`` of the caller's."""
    return DayTables(spark, root, TABLES | (more or {}), ORDERS)


def files_at_hand(spark: SparkSession, sources: list[StationFiles]) -> DataFrame:
    """``source``, ``path`` and ``file_key`` of all files; their contents are not read."""
    listed = []
    for source in sources:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source.path)
        listed.append(files.select(F.lit(source.name).alias("source"), "path", file_key().alias("file_key")))
    return reduce(DataFrame.unionByName, listed)


def recorded_files(tables: DayTables, state: dict) -> DataFrame:
    """The files that the tables of ``state`` contain."""
    record = state["notes"].get("record")
    return tables.spark.read.schema(RECORD).parquet(record) if record else tables.spark.createDataFrame([], RECORD)


def stored_readings(tables: DayTables, state: dict | None = None) -> DataFrame:
    """Typed readings of all files taken in, repeats included."""
    state = state or tables.state()
    rows = tables.read_parts("readings", state["notes"].get("parts", [])).drop("part")
    if not state["notes"].get("lost"):
        return rows
    record = recorded_files(tables, state).select("file_key")
    return rows.join(broadcast_if_bounded(record, row_bound(record)), "file_key", "left_semi")


def take_in(tables: DayTables, sources: list[StationFiles]) -> bool:
    """Bring readings, deduplicated readings, hourly and daily tables up to the files at hand; tells if anything changed."""
    spark, state = tables.spark, tables.state()
    record_path = f"{tables.root}/records/{uuid.uuid4().hex}"
    files_at_hand(spark, sources).write.parquet(record_path)
    now, before = spark.read.schema(RECORD).parquet(record_path), recorded_files(tables, state)
    new = now.join(before, ["source", "file_key"], "left_anti").collect()  # names of files, which their reader lists as well
    gone = before.join(now, ["source", "file_key"], "left_anti").select("file_key")
    lost = not gone.isEmpty()
    if not new and not lost and "record" in state["notes"]:
        return False

    parts = state["notes"].get("parts", [])
    arrived = []
    for source in sources:
        # Readers take paths as patterns, so their special characters are escaped.
        paths = [re.sub(r"([\\*?{}\[\]])", r"\\\1", row["path"]) for row in new if row["source"] == source.name]
        if paths:
            arrived.append(source.read(paths).withColumn("source", F.lit(source.name)).select(*READING_COLUMNS, file_key().alias("file_key")))
    days = []
    if lost:
        days.append(tables.read_parts("readings", parts).join(gone, "file_key", "left_semi").select("station", "date"))
    if arrived:
        rows = reduce(DataFrame.unionByName, arrived)
        rows = rows.withColumn("date", F.to_date("valid")).withColumn("year", F.year("valid"))
        added = tables.write_part(rows.select(*FILE_READINGS.names), ("station", "valid"))
        days.append(tables.read_parts("readings", [added]).select("station", "date"))
        parts = [*parts, added]
    if len(parts) > 2 * MOST_PARTS:
        small = tables.read_parts("readings", parts[1:]).drop("part").join(now.select("file_key"), "file_key", "left_semi")
        parts = [parts[0], tables.write_part(small.select(*FILE_READINGS.names), ("station", "valid"))]
    first = "hourly" not in state["tables"]
    state["notes"] |= {"parts": parts, "record": record_path, "lost": lost or bool(state["notes"].get("lost"))}

    touched, readings = None, stored_readings(tables, state)
    if not first:
        touched = tables.write_days(reduce(DataFrame.unionByName, days))
        readings = touched.of(readings)
    most = readings.groupBy("year").count().agg(F.max("count")).first()[0] or 0
    lots_a_year = most // READINGS_OF_A_LOT + 1
    deduped = keep_first(in_lots(usable(readings), lots_a_year), extra_keys=("date", "lot")).withColumn("year", F.year("date"))
    tables.change(state, "deduped", deduped.select(*DEDUPED.names, "lot"), touched)

    def changed(name: str) -> DataFrame:
        rows = tables.read(name, state)
        return touched.of(rows) if touched else rows

    tables.change(state, "hourly", clean_hourly_from_deduped(in_lots(changed("deduped"), lots_a_year)), touched)
    tables.change(state, "daily", daily_heat(changed("hourly")).select(*schemas.DAILY.names), touched)
    tables.publish(state)
    return True


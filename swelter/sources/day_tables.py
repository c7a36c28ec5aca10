"""Tables that change by station-day, and switch to their new state all at once.

A table consists of parts. The first holds all rows of its time; each later one
holds the new rows of some station-days, with a list of those days, which may have
lost all their rows. Of every station-day, the newest part that lists it counts. So an
update writes the rows of its own station-days only and never touches a file that
somebody may be reading.

Which parts make up which table stands in one small file, the list. An update writes
its parts first and then a new list under the next number. Readers take the newest
list. A stop at any moment before that leaves the tables as they were, and several
tables change together or not at all. Facts that must fit the tables, such as which
input files they contain, are kept as notes in the same list.

Parts are merged now and then, so that a table never has many. Files that no list
names any more are left for their owner to delete (``unlisted_parts``), since a
reader may still use them. One process at a time may change a set of tables.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swelter.operators.joins import broadcast_if_bounded

# With more parts than this, small ones are merged.
MOST_PARTS = 8
DAYS = "station string, date date, part string"


class StationDays(NamedTuple):
    """Stored station-days, with their years and number."""

    part: str
    rows: DataFrame
    years: list[int | None]
    count: int

    def of(self, table: DataFrame) -> DataFrame:
        """Rows of ``table`` that fall on these station-days; other years are not read."""
        wanted = F.col("year").isin([y for y in self.years if y is not None])
        if None in self.years:
            wanted = wanted | F.col("year").isNull()
        few = broadcast_if_bounded(self.rows, self.count).select(F.col("station").alias("of_station"), F.col("date").alias("of_date"))
        same = F.col("station").eqNullSafe(F.col("of_station")) & F.col("date").eqNullSafe(F.col("of_date"))
        return table.where(wanted).join(few, same, "left_semi")


class DayTables:
    """Tables with the columns ``station``, ``date`` and ``year``, kept under ``root``.

    ``schemas`` names them; ``orders`` gives the columns by which rows lie in files.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType], orders: dict[str, Sequence[str]] | None = None):
        self.spark, self.root, self.schemas, self.orders = spark, root.rstrip("/"), schemas, orders or {}

    # -- the list -------------------------------------------------------------
    def _path(self, *names: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *names]))

    def _files(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _newest(self) -> int:
        files, folder = self._files(), self._path("lists")
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        return max((int(n) for n in names if n.isdigit()), default=0)

    def state(self) -> dict:
        """The newest list: ``tables`` with their parts, and ``notes``."""
        number = self._newest()
        if not number:
            return {"number": 0, "tables": {}, "notes": {}}
        stream = self._files().open(self._path("lists", f"{number:09d}"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish(self, state: dict) -> None:
        """Make ``state`` the newest list, in one step."""
        files, number = self._files(), state["number"] + 1
        draft, final = self._path("lists", f"draft-{uuid.uuid4().hex}"), self._path("lists", f"{number:09d}")
        stream = files.create(draft, False)
        stream.write(bytearray(json.dumps(state | {"number": number}), "utf-8"))
        stream.close()
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"{self.root} was changed by another process meanwhile")

    # -- parts ----------------------------------------------------------------
    def write_part(self, rows: DataFrame, order: Sequence[str] = ()) -> str:
        """Write ``rows`` as a part that no table has yet; returns its name.

        Rows are dealt out by year; adaptive execution splits large years and joins small ones.
        Rows with a column ``lot`` are dealt out already (see ``in_lots``) and stay where they are.
        """
        part = f"p{uuid.uuid4().hex}"
        rows = rows.drop("lot") if "lot" in rows.columns else rows.hint("rebalance", "year")
        rows.sortWithinPartitions("year", *order).write.partitionBy("year").parquet(f"{self.root}/rows/part={part}")
        return part

    def write_days(self, days: DataFrame) -> StationDays:
        """Store the distinct station-days of ``days``, to be changed in one or more tables."""
        part = f"p{uuid.uuid4().hex}"
        path = f"{self.root}/days/part={part}"
        days.select("station", "date").distinct().write.parquet(path)
        stored = self.spark.read.schema("station string, date date").parquet(path)
        years = stored.groupBy(F.year("date").alias("year")).count().collect()  # one row per calendar year
        return StationDays(part, stored, [r["year"] for r in years], sum(r["count"] for r in years))

    def read_days(self, listed: list[dict]) -> DataFrame:
        """The station-days that the parts ``listed`` (none of them a table's first) replace."""
        folders = [f"{self.root}/days/part={p['days']}" for p in listed]
        return self.spark.read.schema("station string, date date").parquet(*folders)

    def read_parts(self, name: str, parts: Sequence[str]) -> DataFrame:
        """All rows of ``parts`` in the layout of table ``name``, with the column ``part``."""
        schema = T.StructType([*self.schemas[name].fields, T.StructField("part", T.StringType())])
        if not parts:
            return self.spark.createDataFrame([], schema)
        folders = [f"{self.root}/rows/part={part}" for part in parts]
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/rows").parquet(*folders).select(*schema.names)

    def _current(self, name: str, listed: list[dict]) -> DataFrame:
        """Rows of the newest part of each station-day, with the column ``part``."""
        rows = self.read_parts(name, [p["part"] for p in listed])
        if len(listed) < 2:
            return rows
        age = F.create_map(*[F.lit(x) for i, p in enumerate(listed) for x in (p["part"], i)])
        age_of_days = F.create_map(*[F.lit(x) for i, p in enumerate(listed[1:], start=1) for x in (p["days"], i)])
        folders = [f"{self.root}/days/part={p['days']}" for p in listed[1:]]
        days = self.spark.read.schema(DAYS).option("basePath", f"{self.root}/days").parquet(*folders)
        newest = days.groupBy(F.col("station").alias("changed_station"), F.col("date").alias("changed_date")).agg(F.max(age_of_days[F.col("part")]).alias("newest"))
        newest = broadcast_if_bounded(newest, sum(p["count"] for p in listed[1:]))
        same = F.col("station").eqNullSafe(F.col("changed_station")) & F.col("date").eqNullSafe(F.col("changed_date"))
        joined = rows.join(newest, same, "left")
        return joined.where(F.col("newest").isNull() | (F.col("newest") == age[F.col("part")])).select(*rows.columns)

    def read(self, name: str, state: dict | None = None) -> DataFrame:
        """Table ``name`` as of ``state`` (now, if not given); empty if it was never written."""
        return self._current(name, (state or self.state())["tables"].get(name, [])).drop("part")

    # -- changes ---------------------------------------------------------------
    def change(self, state: dict, name: str, rows: DataFrame, days: StationDays | None = None, base: str | None = None) -> None:
        """Put ``rows`` in place of what table ``name`` holds for ``days``, or of all it holds.

        With ``base`` the table starts as that table instead of its former self, without
        a copy. Only ``state`` changes; ``publish`` makes it count.
        """
        listed = state["tables"].get(base or name, [])
        part = {"part": self.write_part(rows, self.orders.get(name, ("station", "date")))}
        if days is None or not listed:
            listed = []
        else:
            part |= {"days": days.part, "count": days.count}
        state["tables"][name] = self._merged(name, [*listed, part])

    def _merged(self, name: str, listed: list[dict]) -> list[dict]:
        """``listed``, with its last parts merged if there are many.

        A part is merged with the later ones unless it is larger than all of them
        together. So parts shrink geometrically, and a row is rewritten a few times at most.
        """
        if len(listed) <= MOST_PARTS:
            return listed
        files = self._files()
        sizes = [files.getContentSummary(self._path("rows", f"part={p['part']}")).getLength() for p in listed]
        first = len(listed) - 1
        while first and sizes[first - 1] <= sum(sizes[first:]):
            first -= 1
        if first == len(listed) - 1:
            return listed
        later = [p["part"] for p in listed[first:]]
        rows = self._current(name, listed).where(F.col("part").isin(later)).drop("part")
        merged = {"part": self.write_part(rows, self.orders.get(name, ("station", "date")))}
        if first:
            days = self.write_days(self.read_days(listed[first:]))
            merged |= {"days": days.part, "count": days.count}
        return [*listed[:first], merged]

    def days_beyond(self, state: dict, name: str, base: str) -> DataFrame | None:
        """The station-days in which table ``name`` may differ from the table ``base`` that it started from; None for all."""
        shared = {p["part"] for p in state["tables"].get(base, [])}
        own = [p for p in state["tables"].get(name, []) if p["part"] not in shared]
        return None if any("days" not in p for p in own) else self.read_days(own)

    def unlisted_parts(self) -> list[str]:
        """Folders of parts that the newest list doesn't name, for their owner to delete once nobody reads them."""
        state, files = self.state(), self._files()
        listed = {name for parts in state["tables"].values() for p in parts for name in (p["part"], p.get("days"))} | set(state["notes"].get("parts", []))
        folders = [s.getPath() for kind in ("rows", "days") if files.exists(self._path(kind)) for s in files.listStatus(self._path(kind))]
        return [f.toString() for f in folders if f.getName().removeprefix("part=") not in listed]

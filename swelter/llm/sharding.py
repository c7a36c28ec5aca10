"""Shards from a consistent-hash ring with bounded loads.

Every shard owns many points of a ring. A document hashes to a place on the
ring and belongs to the shard of the next point clockwise, unless that shard
is full: then it goes on clockwise to the next shard with room. With capacities
that add up to the number of documents, shard sizes differ by one row at most,
and only the few percent of documents above a shard's capacity leave their home.

The walk round the ring needs only the number of documents between two
neighbouring points (an arc), so the plan is made from one count per arc,
whose number depends on the ring and not on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.llm.tables import read_table, text_bytes

SHARDS = 40
POINTS_PER_SHARD = 256
# Bytes of a stored row besides its text.
ROW_OVERHEAD = 16


def ring_points(shards: int, points_per_shard: int = POINTS_PER_SHARD) -> tuple[np.ndarray, np.ndarray]:
    """Places of all points in clockwise order, and the shard that owns each.

    A shard's points depend on its number alone, so another shard leaves the
    points of the others where they are.
    """
    places = np.array(
        [xxhash.xxh64_intdigest(f"{s}/{p}") for s in range(shards) for p in range(points_per_shard)], dtype=np.uint64
    ).astype(np.int64)
    order = np.argsort(places, kind="stable")
    return places[order], np.repeat(np.arange(shards), points_per_shard)[order]


def spread_overflow(counts: Sequence[int], owners: Sequence[int], capacity: Sequence[int]) -> list[tuple[int, int, int, int]]:
    """Where the documents of each arc go: rows of (arc, first rank, shard, first slot).

    A shard keeps documents of its own arcs, in ring order, up to its capacity.
    The rest of an arc goes clockwise to the next shards with room.
    """
    free = list(capacity)
    taken: list[tuple[int, int, int, int]] = []
    overflow: list[tuple[int, int, int]] = []
    for arc, n in enumerate(counts):
        own = min(n, free[owners[arc]])
        if own:
            taken.append((arc, 0, owners[arc], own))
            free[owners[arc]] -= own
        if n > own:
            overflow.append((arc, own, n - own))
    for arc, rank, left in overflow:
        point = arc
        while left:
            point = (point + 1) % len(owners)
            part = min(left, free[owners[point]])
            if part:
                taken.append((arc, rank, owners[point], part))
                free[owners[point]] -= part
                rank, left = rank + part, left - part
    filled = [0] * len(free)
    plan = []
    for arc, rank, shard, n in sorted(taken):
        plan.append((arc, rank, shard, filled[shard]))
        filled[shard] += n
    return plan


def assign_shards(
    docs: DataFrame, shards: int = SHARDS, points_per_shard: int = POINTS_PER_SHARD, slack: float = 0.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Shard and slot of every row of ``docs``, with its size and checksum.

    ``slack`` is the room a shard has above its equal part: 0 gives shards of
    equal row counts (one apart at most), more room moves fewer documents.
    Slots count from 0 in each shard without gaps. A null text has no bytes; a
    null id has a place on the ring like any other; repeated rows each get a
    slot of their own; an empty table gives an empty result.
    """
    places, owners = ring_points(shards, points_per_shard)

    @F.pandas_udf("int")
    def arc_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(places, place.to_numpy(np.int64)) % len(places)).astype("int32")

    placed = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col).alias("place"), text_bytes(text_col).alias("bytes"))
    counts = [0] * len(places)
    for row in placed.groupBy(arc_of("place").alias("arc")).count().collect():  # a row for each ring point at most
        counts[row["arc"]] = row["count"]
    total = sum(counts)
    room = int(total * (1 + slack))
    capacity = [room // shards + (s < room % shards) for s in range(shards)]
    plan = np.array(spread_overflow(counts, owners.tolist(), capacity), dtype=np.int64).reshape(-1, 4)
    starts = (plan[:, 0] << 40) + plan[:, 1]

    @F.pandas_udf("shard int, slot long")
    def seat(arc: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rank = rank.to_numpy(np.int64)
        part = plan[np.searchsorted(starts, (arc.to_numpy(np.int64) << 40) + rank, side="right") - 1]
        return pd.DataFrame({"shard": part[:, 2].astype("int32"), "slot": part[:, 3] + rank - part[:, 1]})

    rows = placed.select(
        "doc_id",
        "place",
        (F.octet_length("bytes") + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32("bytes").alias("text_crc32"),
        arc_of("place").alias("arc"),
    )
    in_arc = Window.partitionBy("arc").orderBy("place", "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(in_arc) - 1)
    seated = ranked.withColumn("seat", seat("arc", "rank"))
    return seated.select("doc_id", "size", "text_crc32", F.col("seat.shard").alias("shard"), F.col("seat.slot").alias("slot"))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, each with its slot."""
    return assign_shards(read_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

"""Near-duplicate embeddings by spherical-cap filters.

A filter is a random direction; a vector belongs to it if their inner product
exceeds a bound, that is, if it lies in the spherical cap around the direction.
Vectors at a small angle share caps, others rarely do, so vectors are compared
only under filters that they share.

Directions are structured: each is put together from one random codeword for the
first half of the coordinates and one for the second. A vector's inner products
with two short lists of codewords then decode the list of all filters that it
exceeds, without trying every direction. Several such codes, each after a rotation
of its own, leave hardly any vector without filters.

Pairs found under a filter are verified by their cosine. A pair that shares several
filters counts under the first of them only, so neither pairs nor lists of
partners leave a task: each vector brings home a count and a link to its cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.llm.components import connected
from swelter.llm.tables import read_table, stored, with_row_key
from swelter.operators.joins import broadcast_if_bounded, row_bound

SIMILARITY = 0.93
CODES = 8
# Filters that two vectors at exactly the least similarity share on average.
SHARED_FILTERS = 7
# Vectors a filter should hold on average, and its largest share of the sphere.
CAP_ROWS = 256
CAP_SHARE = 1 / 200
# Vectors compared in one piece; filters with more are cut into blocks.
CELL_ROWS = 2048
LEAST_COORDINATES = 16


class CapFilters:
    """Random filters for which two vectors at cosine ``similarity`` share ``shared`` on average."""

    def __init__(self, rows: int, similarity: float = SIMILARITY, shared: float = SHARED_FILTERS):
        normal = NormalDist()
        share = min(CAP_SHARE, CAP_ROWS / max(rows, 1))
        self.bound = normal.inv_cdf(1 - share)
        # The chance that a vector at that cosine exceeds a filter which the other one exceeds.
        grid = np.linspace(self.bound, self.bound + 6, 2000)
        density = np.exp(-(grid**2 - self.bound**2) / 2)
        spread = math.sqrt(max(1 - similarity**2, 1e-12))
        also = np.array([normal.cdf((similarity * z - self.bound) / spread) for z in grid])
        together = float((density * also).sum() / density.sum())
        self.words = math.ceil(math.sqrt(shared / together / CODES / share))

    @lru_cache(maxsize=4)
    def codes(self, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For vectors of ``size`` numbers, each code's two codebooks, turned by its rotation."""
        made = []
        wide = max(size, LEAST_COORDINATES)
        for code in range(CODES):
            rng = np.random.default_rng([code, size])
            turn = np.linalg.qr(rng.standard_normal((wide, size)))[0]
            halves = np.array_split(turn, 2)
            made.append(tuple(half.T @ rng.standard_normal((len(half), self.words)) for half in halves))
        return made

    def decode(self, units: np.ndarray) -> list[np.ndarray]:
        """The numbers of all filters that each unit vector exceeds, in ascending order."""
        found: list[list[np.ndarray]] = [[] for _ in units]
        for code, (first, second) in enumerate(self.codes(units.shape[1])):
            left, right = units @ first, units @ second
            for row, (a, b) in enumerate(zip(left, right, strict=True)):
                # Only words that can reach the bound with the best word of the other half.
                i, j = np.flatnonzero(a >= self.bound - b.max()), np.flatnonzero(b >= self.bound - a.max())
                x, y = np.nonzero(a[i][:, None] + b[j][None, :] >= self.bound)
                found[row].append((code * self.words + i[x]) * self.words + j[y])
        return [np.concatenate(lists) for lists in found]


def to_units(vectors: np.ndarray) -> np.ndarray:
    """Finite vectors other than zero at length one, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares of huge or tiny numbers stay in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable_vectors(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each vector length, the rows of usable vectors and those vectors.

    A vector is usable if it is not null, empty or zero and has only finite components.
    """
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    numbers = column.drop_null().flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    usable = {}
    for size in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == size)
        vectors = numbers[starts[rows][:, None] + np.arange(size)]
        top = np.abs(vectors).max(axis=1)
        good = np.isfinite(top) & (top > 0)
        usable[size] = rows[good], vectors[good]
    return usable


def clusters(near: np.ndarray) -> np.ndarray:
    """The first member of each row's cluster in the symmetric matrix ``near``."""
    root = np.full(len(near), -1)
    for start in range(len(near)):
        if root[start] < 0:
            root[start], edge = start, np.array([start])
            while len(edge):
                edge = np.flatnonzero(near[edge].any(axis=0) & (root < 0))
                root[edge] = start
    return root


def link_cell(units: np.ndarray, filters: list[np.ndarray], here: int, block: np.ndarray | None, similarity: float) -> tuple:
    """Members with a link in one cell: their positions, pairs that count here, and the first member of their cluster.

    A pair counts here if no earlier filter holds both. With ``block`` only
    members of different blocks are compared.
    """
    near = units @ units.T >= similarity
    np.fill_diagonal(near, False)
    if block is not None:
        near &= block[:, None] != block[None, :]
    linked = np.flatnonzero(near.any(axis=1))
    if not len(linked):
        return linked, linked, linked
    near = near[np.ix_(linked, linked)]
    earlier = [filters[i][filters[i] < here] for i in linked]
    names, column = np.unique(np.concatenate(earlier), return_inverse=True)
    held = np.zeros((len(linked), len(names)), dtype=np.float32)
    held[np.repeat(np.arange(len(linked)), [len(e) for e in earlier]), column] = 1
    counted = (near & (held @ held.T == 0)).sum(axis=1)
    return linked, counted, linked[clusters(near)]


def with_cells(caps: DataFrame) -> DataFrame:
    """``caps`` with the ``cell`` in which each row is compared.

    A filter with more than ``CELL_ROWS`` rows is cut into blocks, and every two
    blocks meet in a cell of their own.
    """
    name = F.concat_ws("/", "size", "filter", "label")
    crowded = caps.groupBy(name.alias("crowd")).agg(F.count("*").alias("n")).where(F.col("n") > CELL_ROWS)
    crowded = stored(crowded.select("crowd", F.ceil(F.col("n") * 2 / CELL_ROWS).cast("int").alias("blocks")), "crowded-filters")
    placed = caps.withColumn("crowd", name).join(broadcast_if_bounded(crowded, row_bound(crowded)), "crowd", "left")
    own = F.when(F.col("blocks").isNotNull(), F.pmod(F.xxhash64("vec"), F.coalesce("blocks", F.lit(1)))).cast("int")
    placed = placed.withColumn("block", own)
    other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = placed.withColumn("other", other)
    cell = F.concat_ws("/", F.least("block", "other"), F.greatest("block", "other"), "crowd")
    return met.select(cell.alias("cell"), "filter", "block", (F.col("block") == F.col("other")).alias("within"), "vec", "filters", "vector")


def embedding_links(vectors: DataFrame, similarity: float = SIMILARITY, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``vec``, ``n`` links to others and ``root``, another member of its cluster, for vectors with links.

    ``id_col`` must be a long without nulls or repeats. A vector has one row for each
    filter under which it met a similar one; counts add up over them.
    """
    rows = vectors.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("vec"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("v"))
    number = "<f4" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "<f8"
    filters = CapFilters(vectors.count(), similarity)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, (at, found) in usable_vectors(batch.column("v")).items():
                for lo in range(0, len(at), 1000):
                    part, raw = at[lo : lo + 1000], found[lo : lo + 1000]
                    lists = filters.decode(to_units(raw))
                    rows = np.repeat(np.arange(len(part)), [len(held) for held in lists])
                    taken = batch.select(["vec", "label"]).take(pa.array(part[rows]))
                    packed = pa.array([held.astype("<i8").tobytes() for held in lists]).take(pa.array(rows))
                    numbers = pa.array([v.astype(number).tobytes() for v in raw]).take(pa.array(rows))
                    flat = np.concatenate(lists) if lists else np.array([], dtype=np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [*taken.columns, pa.array(np.full(len(rows), size, dtype=np.int32)), pa.array(flat.astype(np.int64)), packed, numbers],
                        names=["vec", "label", "size", "filter", "filters", "vector"],
                    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches):
            here, within = cell.column("filter")[0].as_py(), cell.column("within")[0].as_py()
            units = to_units(np.array([np.frombuffer(v, number) for v in cell.column("vector").to_pylist()]))
            lists = [np.frombuffer(f, "<i8") for f in cell.column("filters").to_pylist()]
            block = None if within is None or within else cell.column("block").to_numpy()
            at, counted, roots = link_cell(units, lists, here, block, similarity)
            if len(at):
                vec = cell.column("vec").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(vec[at]), pa.array(counted.astype(np.int64)), pa.array(vec[roots])], names=["vec", "n", "root"])

    caps = rows.mapInArrow(decode, "vec long, label string, size int, filter long, filters binary, vector binary")
    dealt = with_cells(caps).repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(compare, "vec long, n long, root long")


def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with the same ``cell``, those with one row left out."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])]).combine_chunks()
        if not table.num_rows:
            continue
        names = table.column("cell").to_numpy()
        cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist()]
        for lo, hi in zip(cuts, cuts[1:], strict=False):
            if hi - lo > 1:
                yield table.slice(lo, hi - lo)
        rest = table.slice(cuts[-1])
    if rest is not None and rest.num_rows > 1:
        yield rest


def link_embeddings(vectors: DataFrame, similarity: float = SIMILARITY, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Vectors with equal labels are linked if their cosine is at least ``similarity``.
    ``component_id`` is the smallest id reachable over links, ``kept`` tells the rows
    that have it as their own id. Null labels, vectors that are null, empty or zero or
    hold a null or non-finite component, and vectors of different lengths link with
    nothing. Rows that share an id, or have none, are vectors of their own; one
    without id is kept if it is linked with none that has one.
    """
    keyed, key = with_row_key(vectors, id_col, vector_col)
    met = stored(embedding_links(keyed, similarity, key, vector_col, label_col), "embedding-links")
    counts = met.groupBy("vec").agg(F.sum("n").alias("n_links"))
    links = met.select(F.col("vec").alias("a"), F.col("root").alias("b")).where("a != b").distinct()
    roots = connected(stored(links, "embedding-edges"))
    ids = keyed.select(F.col(key).alias("vec"), F.col(id_col).alias("vec_id"))
    found = ids.join(counts, "vec", "left").join(roots, F.col("vec") == F.col("node"), "left")
    if key == id_col:
        found = found.withColumn("component_id", F.coalesce("root", "vec"))
    else:
        names = ids.select(F.col("vec").alias("root"), F.col("vec_id").alias("component_id"))
        found = found.withColumn("root", F.coalesce("root", "vec")).join(names, "root")
    kept = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", kept.alias("kept"))


def link_corpus_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links, component and representative of every embedding."""
    return link_embeddings(read_table(spark, source_dir, "embeddings"))

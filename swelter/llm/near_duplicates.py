"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A vantage-point tree splits fingerprints at a distance from a chosen one (the
vantage point). By the triangle inequality a search within ``radius`` needs
the inner branch only if the query's distance is at most split + radius, and
the outer branch only if it is more than split - radius. Fingerprints near a
boundary go to the shards on both sides.

Distances between whole 64-bit fingerprints crowd around 32, where such bounds
prune little. So the fingerprint is cut into more bands than ``max_bits``: two fingerprints
that differ in ``max_bits`` bits at most are equal in all bands that are left over.
Each choice of so many bands has a tree over the distances inside them. The more
fingerprints there are, the more bands a tree takes, so that it can tell them apart
and shards stay small. Inside a shard, whole fingerprints are compared exactly,
again only where their distances to a vantage point allow it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.llm.components import connected
from swelter.llm.tables import drop_ids, read_table, stored, text_bytes, with_row_key

SHINGLE_WORDS = 4
MAX_BITS = 4
# Fingerprints a shard should hold, and how many the trees are fitted on.
SHARD_SIZE = 4000
SAMPLE_FINGERPRINTS = 50_000
BLOCK = 256


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text's word shingles: a bit is 1 if set in over half their hashes."""
    from xxhash import xxh64_intdigest

    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(words, len(found)) - 1
    spans = zip(starts[: len(found) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long) of every row; a text without words has fingerprint 0."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), of(text_bytes(text_col)).alias("fingerprint"))


class VantageTree:
    """Splits fingerprints by their distance, in the bits of ``mask``, to vantage points."""

    def __init__(self, sample: np.ndarray, mask: int, leaves: int):
        self.mask = np.uint64(mask)
        self.leaves = 0
        self.root = self._grow(np.sort(sample), leaves)

    def _distance(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & self.mask)

    def _grow(self, points: np.ndarray, leaves: int) -> int | tuple:
        if leaves > 1 and len(points) > 1:
            # Of a few points, the one whose distances spread most splits best.
            chosen = max(points[:: -(-len(points) // 8)], key=lambda v: self._distance(points, v).std())
            distance = self._distance(points, chosen)
            split = int(np.median(distance))
            split -= (distance <= split).all()
            inner = distance <= split
            if inner.any():
                share = min(leaves - 1, max(1, round(leaves * inner.mean())))
                return chosen, split, self._grow(points[inner], share), self._grow(points[~inner], leaves - share)
        self.leaves += 1
        return self.leaves - 1

    def search(self, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the positions of the points whose ball of ``radius`` reaches it."""
        waiting = [(self.root, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            vantage, split, inner, outer = node
            distance = self._distance(points[rows], vantage).astype(int)
            waiting.append((inner, rows[distance <= split + radius]))
            waiting.append((outer, rows[distance > split - radius]))


def bands_of(bands: int) -> list[int]:
    """Masks that cut 64 bits into ``bands`` runs of nearly equal length."""
    cuts = [64 * i // bands for i in range(bands + 1)]
    return [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:], strict=False)]


def tree_masks(rows: int, max_bits: int, shard_size: int) -> list[int]:
    """The bits that each tree looks at.

    Of ``max_bits + spare`` bands, ``max_bits`` differing bits leave ``spare`` equal.
    More spare bands part more fingerprints but take more trees; the number with
    the fewest comparisons for ``rows`` fingerprints is chosen.
    """

    def comparisons(spare: int) -> float:
        told_apart = 1 << (64 // (max_bits + spare) * spare)
        return comb(max_bits + spare, spare) * (shard_size + rows / told_apart)

    spare = min(range(1, max(2, 65 - max_bits)), key=comparisons)
    return [sum(chosen) for chosen in combinations(bands_of(max_bits + spare), spare)]


def link_clusters(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints with a neighbour within ``max_bits``, and the smallest of each one's cluster.

    Sorted by distance to a vantage point, a fingerprint's neighbours lie at most
    ``max_bits`` further out. Clusters then grow from those with a neighbour;
    each leaves the search once it is reached, so no list of pairs arises.
    """
    outward = np.bitwise_count(points ^ points[0]).astype(int)
    order = np.argsort(outward, kind="stable")
    points, outward = points[order], outward[order]
    linked = np.zeros(len(points), dtype=bool)
    for lo in range(0, len(points), BLOCK):
        hi = min(lo + BLOCK, len(points))
        end = np.searchsorted(outward, outward[hi - 1] + max_bits, side="right")
        near = np.bitwise_count(points[lo:hi, None] ^ points[None, lo:end]) <= max_bits
        near[np.arange(hi - lo), np.arange(hi - lo)] = False
        linked[lo:hi] |= near.any(axis=1)
        linked[lo:end] |= near.any(axis=0)
    left = np.sort(points[linked])
    members, roots = [], []
    while len(left):
        root, edge, left = left[0], left[:1], left[1:]
        while len(edge):
            members.append(edge)
            roots.append(np.full(len(edge), root))
            reached = np.zeros(len(left), dtype=bool)
            for lo in range(0, len(edge), BLOCK):
                reached |= (np.bitwise_count(edge[lo : lo + BLOCK, None] ^ left[None, :]) <= max_bits).any(axis=0)
            edge, left = left[reached], left[~reached]
    return (np.concatenate(members), np.concatenate(roots)) if members else (left, left)


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, bands: int | None = None, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``fingerprint`` values within ``max_bits`` of each other.

    Links form a star around each shard's clusters instead of all pairs. By default
    trees look at bands that near fingerprints have in common, so they are searched with
    radius 0 and each fingerprint goes to one shard per tree. With a given number of
    ``bands``, each has a tree, searched with the bits that may differ in it.
    """
    rows = distinct.count()
    masks = bands_of(bands) if bands else tree_masks(rows, max_bits, shard_size)
    share = min(1.0, SAMPLE_FINGERPRINTS / max(rows, 1))
    drawn = distinct.sample(share, seed=11).limit(2 * SAMPLE_FINGERPRINTS).collect()
    sample = np.array([r["fingerprint"] for r in drawn], dtype=np.int64).view(np.uint64)
    trees = [VantageTree(sample, mask, max(1, rows // shard_size)) for mask in masks]
    radius = max_bits // bands if bands else 0

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = batch.column(0).to_numpy()
            for tree, grown in enumerate(trees):
                for leaf, found in grown.search(signed.view(np.uint64), radius):
                    shard = np.full(len(found), (tree << 32) + leaf)
                    yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(signed[found])], names=["shard", "fingerprint"])

    def clusters(shard: pd.DataFrame) -> pd.DataFrame:
        members, roots = link_clusters(np.unique(shard["fingerprint"].to_numpy().view(np.uint64)), max_bits)
        found = pd.DataFrame({"a": members.view(np.int64), "b": roots.view(np.int64)})
        return found[found["a"] != found["b"]]

    sharded = distinct.select("fingerprint").mapInArrow(to_shards, "shard long, fingerprint long")
    return sharded.groupBy("shard").applyInPandas(clusters, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, bands: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in ``max_bits`` bits at most are linked;
    ``component_id`` is the smallest id reachable over links (null if only rows
    without id are). Texts that are null, empty or without words share
    fingerprint 0. Repeated rows are returned once each; an empty table gives an
    empty result.
    """
    hashed = stored(fingerprints(docs, words, id_col, text_col), "fingerprints")
    smallest = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    roots = connected(stored(fingerprint_links(smallest.select("fingerprint"), max_bits, bands), "links"))
    rooted = smallest.join(roots, smallest["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    members = rooted.select("fingerprint", "root").join(named, "root").select("fingerprint", "component_id")
    return hashed.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document left of each group of near-duplicates, the one with the smallest id.

    Every row is a document of its own, also if it shares its id with others or has
    none. A document without id stays only if no other in its group has one.
    """
    keyed, key = with_row_key(docs, id_col, text_col)
    groups = stored(near_duplicate_groups(keyed, words, max_bits, id_col=key, text_col=text_col), "groups")
    later = groups.where("doc_id != component_id").select(F.col("doc_id").alias(key))
    return drop_ids(keyed, later, key).select(*docs.columns)


def group_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

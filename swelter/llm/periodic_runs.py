"""Periodic runs in texts: stretches of words that repeat themselves with a fixed period.

A run is a stretch with a smallest period q (words q apart are identical) that is
at least three periods and 24 words long and that no neighbouring word extends.

Runs are searched at dyadic scales. A run whose period lies between B and 2B holds
a whole block that starts at a multiple of B and occurs again one period later. The
sum of squared differences between a block and every place of a following window is
a convolution, computed in exact integers by number-theoretic transforms modulo a
prime; it is zero where the block occurs. The distances found are the seeds: each
is extended, word by word, to the whole stretch with that period.

Blocks hold 128 words at most, so transforms have a bounded length at every scale.
They are short enough to be matrix products whose sums stay below 2**53, where
double precision is exact. All texts of a batch lie end to end in one array, with a
number of its own between two of them that matches nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swelter.llm.tables import text_bytes

LEAST_PERIODS = 3
LEAST_WORDS = 24
# Scales start where a block and its next occurrence fit into the shortest run.
FIRST_BLOCK = 8
LONGEST_BLOCK = 128
# A prime with roots of unity for every length used: 256 products of two residues add up to less than 2**53.
PRIME, GENERATOR = 5_767_169, 3
# Bytes of text taken together; a longer text is taken by itself.
BATCH_BYTES = 2_400_000


@lru_cache(maxsize=16)
def transform(length: int, inverse: bool) -> np.ndarray:
    """The matrix of the number-theoretic transform of ``length`` (without the factor 1/length)."""
    root = pow(GENERATOR, (PRIME - 1) // length * (length - 1 if inverse else 1), PRIME)
    powers = [1]
    for _ in range(length - 1):
        powers.append(powers[-1] * root % PRIME)
    return np.array(powers, dtype=np.float64)[np.outer(np.arange(length), np.arange(length)) % length]


def residue(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, exact for whole numbers from 0 up to 2**53."""
    rest = x - np.floor(x * (1 / PRIME)) * PRIME
    rest[rest < 0] += PRIME
    rest[rest >= PRIME] -= PRIME
    return rest


def occurrences(words: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks and distances up to ``2 * scale`` at which they occur again, by distance and start.

    Distances begin at ``scale``, at the first scale at one. ``words`` are numbers below the prime.
    """
    size = min(scale, LONGEST_BLOCK)
    first = 0 if scale == FIRST_BLOCK else scale
    blocks = np.arange(0, len(words) - size, scale)
    if not len(blocks):
        return blocks, blocks
    # Beyond the end, zeros: no word has that number.
    padded = np.concatenate([words, np.zeros(2 * scale + 2 * size)])
    squares = np.cumsum(np.concatenate([[0], residue(padded**2)]))
    power = residue(squares[size:] - squares[:-size])  # of the block at each place
    windows = np.lib.stride_tricks.sliding_window_view(padded, 2 * size)[::size]
    ahead = residue(windows @ transform(2 * size, False))
    own = residue(padded[blocks[:, None] + np.arange(size)] @ transform(2 * size, True)[:size])
    share = pow(2 * size, -1, PRIME)
    found = []
    for offset in range(first, 2 * scale, size):
        at = blocks + offset
        product = residue(residue(own * ahead[at // size]) @ transform(2 * size, True))[:, :size]
        product = residue(product * share)
        difference = power[blocks][:, None] + power[at[:, None] + np.arange(size)] - 2 * product
        block, lag = np.nonzero((difference == 0) | (np.abs(difference) == PRIME))
        found.append((blocks[block], offset + lag))
    starts, distances = (np.concatenate(part) for part in zip(*found, strict=True))
    real = (distances > 0) & (starts + distances + size <= len(words))
    starts, distances = starts[real], distances[real]
    order = np.lexsort((starts, distances))
    return starts[order], distances[order]


def agree(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading items of two arrays are equal."""
    most, done, step = min(len(left), len(right)), 0, 64
    while done < most:
        different = left[done : min(done + step, most)] != right[done : min(done + step, most)]
        if different.any():
            return done + int(different.argmax())
        done, step = done + step, step * 4
    return most


def known_to_repeat(starts: np.ndarray, ends: np.ndarray, distances: np.ndarray, runs: dict[tuple[int, int], int]) -> np.ndarray:
    """Seeds inside a run whose period divides their distance: they lead to nothing new."""
    if not runs:
        return np.zeros(len(starts), dtype=bool)
    spans = np.array(sorted((start, end, period) for (start, end), period in runs.items()))
    # Of the runs that start before a seed, the one that ends last.
    last = np.maximum.accumulate(spans[:, 1] * len(spans) + np.arange(len(spans))) % len(spans)
    before = np.searchsorted(spans[:, 0], starts, side="right") - 1
    run = spans[last[np.maximum(before, 0)]]
    return (before >= 0) & (ends <= run[:, 1]) & (distances % run[:, 2] == 0)


def find_runs(words: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, end, period`` of all runs of ``words``: texts of descending ``lengths``, each followed by a separator."""
    runs: dict[tuple[int, int], int] = {}
    scale, ends = FIRST_BLOCK, np.cumsum(lengths + 1)
    # Texts shorter than a scale's shortest run take no part in it.
    while texts := int((lengths >= max(LEAST_WORDS, LEAST_PERIODS * scale)).sum()):
        part = words[: ends[texts - 1]]
        starts, distances = occurrences(part.astype(np.float64) % PRIME, scale)
        new = ~known_to_repeat(starts, starts + distances + min(scale, LONGEST_BLOCK), distances, runs)
        distance, reach = 0, 0
        for start, step in zip(starts[new].tolist(), distances[new].tolist(), strict=True):
            if step != distance:
                distance, reach = step, 0
            if start < reach:
                continue
            ahead = agree(part[start:], part[start + step :])
            behind = agree(part[:start][::-1], part[: start + step][::-1])
            reach = start + ahead
            first, end = start - behind, start + ahead + step
            if end - first >= max(LEAST_WORDS, LEAST_PERIODS * step):
                # Distances ascend, so the smallest period of a stretch comes first.
                runs.setdefault((first, end), step)
        scale *= 2
    return [(start, end, period) for (start, end), period in runs.items()]


def runs_of_texts(texts: list[bytes]) -> list[tuple[list[bytes], list[tuple[int, int, int]]]]:
    """The words of each text and its runs (``start, length, period``, in words, by start and period)."""
    split = [text.split() for text in texts]
    order = sorted(range(len(texts)), key=lambda i: -len(split[i]))
    numbers: dict[bytes, int] = {}
    lengths = np.array([len(split[i]) for i in order], dtype=np.int64)
    words = np.empty(int(lengths.sum()) + len(texts), dtype=np.int64)
    at = 0
    for i in order:
        found = split[i]
        words[at : at + len(found)] = [numbers.setdefault(w, len(numbers) + 1) for w in found]
        at += len(found) + 1
    firsts = np.cumsum(lengths + 1) - lengths - 1
    words[firsts + lengths] = len(numbers) + 1 + np.arange(len(texts))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, end, period in find_runs(words, lengths):
        text = int(np.searchsorted(firsts, start, side="right")) - 1
        runs[order[text]].append((start - int(firsts[text]), end - start, period))
    return [(found, sorted(r, key=lambda run: (run[0], run[2]))) for found, r in zip(split, runs, strict=True)]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run repeats, joined by single spaces: of each run, its first period stays."""
    if not runs:
        return b" ".join(words)
    repeated = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        repeated[start + period] += 1
        repeated[start + length] -= 1
    kept = np.cumsum(repeated[:-1]) == 0
    return b" ".join([word for word, keep in zip(words, kept.tolist(), strict=True) if keep])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` (start, length, period) and ``collapsed`` of every row of ``docs``.

    Words are what stands between ASCII white space, numbered from 0. ``collapsed``
    is the text with one period left of each run. Texts that are null, empty or
    blank have no runs and collapse to nothing; repeated rows are returned once each.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy().astype(np.int64))
            lo = 0
            while lo < batch.num_rows:
                before = sizes[lo - 1] if lo else 0
                hi = max(lo + 1, int(np.searchsorted(sizes, before + BATCH_BYTES, side="right")))
                found = runs_of_texts(batch.column("text").slice(lo, hi - lo).to_pylist())
                runs = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in r] for _, r in found]
                texts = [collapse(words, r) for words, r in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo), pa.array(runs, run_type), pa.array(texts, pa.binary())], names=["doc_id", "runs", "collapsed"]
                )
                lo = hi

    texts = docs.select(F.col(id_col).alias("doc_id"), text_bytes(text_col).alias("text"))
    schema = f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    return texts.mapInArrow(search, schema).withColumn("collapsed", F.col("collapsed").cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with most periods, and digests of all runs and of the collapsed text.

    The run with the greatest length / period wins, then the smallest start, then the smallest period.
    """
    # Whole numbers compare exactly where quotients might round to a tie.
    def better(best, run):
        ahead = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | ahead, run).otherwise(best)

    found = periodic_runs(docs)
    best = F.aggregate("runs", F.get("runs", F.lit(0)), better)
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

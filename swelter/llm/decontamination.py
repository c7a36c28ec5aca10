"""Benchmark passages in training text, found with an FM-index per shard of documents.

Each task indexes the documents of a batch once and searches all benchmark
phrases in it together. The index is the Burrows-Wheeler transform of the
shard's words in a wavelet tree; a phrase is searched from its last word to its
first, and sampled suffix positions say where it occurs. Overlapping
occurrences merge into spans to remove.

A phrase consists of words that occur in the benchmark, so only stretches of
such words, long enough for the shortest phrase, enter the index.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.llm.suffixes import suffix_array
from swelter.llm.tables import read_table, text_bytes

WINDOW = 10
# Every so manieth position of a shard's suffix array is kept.
SAMPLE_STEP = 8
# Benchmark text that is searched for in one pass over the documents.
BLOCK_BYTES = 32 << 20
# Benchmark windows that are searched for together; bounds a task's memory.
WINDOWS_AT_ONCE = 200_000
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# A-Z in lower case; all other ASCII characters but digits and letters become spaces.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isdigit() or 97 <= b <= 122 else 32 for b in range(256))
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class WaveletTree:
    """Counts how often a value occurs before a position, for many values at once."""

    def __init__(self, values: np.ndarray, largest: int):
        self.levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (values >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones, dtype=np.int32)))
            self.levels.append((bit, before, len(values) - int(before[-1])))
            values = np.concatenate((values[ones == 0], values[ones == 1]))

    def rank(self, value: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for bit, before, zeros in self.levels:
            one = (value >> bit) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            position = np.where(one, zeros + before[position], position - before[position])
        return position - start


class FMIndex:
    """Index of a word sequence in which 0 separates stretches."""

    def __init__(self, symbols: np.ndarray, largest: int, step: int = SAMPLE_STEP):
        breaks = symbols == 0
        # Separators differ from each other, so no phrase and no tie runs across them.
        keys = np.where(breaks, np.cumsum(breaks), symbols.astype(np.int64) + breaks.sum())
        order = suffix_array(keys)
        self.last = symbols[order - 1]
        self.first_row = np.searchsorted(np.sort(symbols), np.arange(largest + 2))
        self.tree = WaveletTree(self.last, largest)
        # A walk back through the text ends at a sampled position or at the start of a stretch.
        self.place = np.where((order % step == 0) | (self.last == 0), order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of ``phrases``, one phrase of equal length per line; a phrase leaves the search once its range is empty."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last), dtype=np.int64)
        alive = np.arange(len(phrases))
        for words in phrases.T[::-1]:
            word = words[alive]
            low[alive] = self.first_row[word] + self.tree.rank(word, low[alive])
            high[alive] = self.first_row[word] + self.tree.rank(word, high[alive])
            alive = alive[high[alive] > low[alive]]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the text of suffix rows."""
        rows, found, steps = rows.copy(), np.full(len(rows), -1, dtype=np.int64), 0
        open_rows = np.arange(len(rows))
        while len(open_rows):
            place = self.place[rows[open_rows]]
            done = place >= 0
            found[open_rows[done]] = place[done] + steps
            open_rows = open_rows[~done]
            word = self.last[rows[open_rows]]
            rows[open_rows] = self.first_row[word] + self.tree.rank(word, rows[open_rows])
            steps += 1
        return found


class Phrases:
    """Benchmark items as numbered words; their windows are cut where they are searched for."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int):
        self.words: dict[bytes, int] = {}
        self.items: list[str] = []
        self.window = window
        spoken = [np.zeros(0, dtype=np.int32)]
        for item, text in items:
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in text.translate(FOLD).split()]
            if ids:
                self.items.append(item)
                spoken.append(np.array(ids, dtype=np.int32))
        self.counts = np.array([len(ids) for ids in spoken[1:]], dtype=np.int64)
        self.numbers = np.concatenate(spoken)
        self.shortest = int(min(self.counts.min(), window)) if self.items else 0

    def windows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Windows of equal length, one per line, with the position in ``items`` of the item that each is from."""
        lengths = np.minimum(self.counts, self.window)
        firsts = np.cumsum(self.counts) - self.counts
        for length in np.unique(lengths):
            chosen = np.flatnonzero(lengths == length)
            sizes = self.counts[chosen] - length + 1
            owners = np.repeat(chosen, sizes)
            starts = np.repeat(firsts[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            for at in range(0, len(starts), WINDOWS_AT_ONCE):
                part = slice(at, at + WINDOWS_AT_ONCE)
                yield self.numbers[starts[part, None] + np.arange(length)], owners[part]


def search_shard(texts: list[bytes], phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[int, set[str]]]:
    """Number of words of each text, first word of each, which words are hit, and the items found by text.

    Words of all texts are numbered through, with one free number after each text.
    """
    words = [t.translate(FOLD).split() for t in texts]
    counts = np.array([len(w) for w in words], dtype=np.int64)
    starts = np.concatenate(([0], np.cumsum(counts + 1)))
    numbers = map(phrases.words.get, chain.from_iterable(chain(w, (b"",)) for w in words), repeat(0))
    symbols = np.fromiter(numbers, dtype=np.int64, count=int(starts[-1]))
    change = np.diff(np.concatenate(([0], (symbols > 0).astype(np.int8), [0])))
    begins, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    long_enough = ends - begins >= max(1, phrases.shortest)
    marks = np.zeros(len(symbols) + 2, dtype=np.int64)
    np.add.at(marks, begins[long_enough], 1)
    np.add.at(marks, ends[long_enough] + 1, -1)  # with the separator after it
    kept = np.flatnonzero(np.cumsum(marks)[: len(symbols)] > 0)
    hit, items = np.zeros(len(symbols) + 1, dtype=np.int64), defaultdict(set)
    if len(kept):
        index = FMIndex(symbols[kept], len(phrases.words))
        for chosen, owners in phrases.windows():
            low, high = index.search(chosen)
            found = np.flatnonzero(high > low)
            # Equal windows have the same rows; each is located once for all of its items.
            firsts, one, kind = np.unique(low[found], return_index=True, return_inverse=True)
            sizes = (high - low)[found[one]]
            rows = np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            places = kept[index.locate(rows)]
            np.add.at(hit, places, 1)
            np.add.at(hit, places + chosen.shape[1], -1)
            named: list[set[str]] = [set() for _ in firsts]
            for phrase, item in zip(kind.tolist(), owners[found].tolist(), strict=True):
                named[phrase].add(phrases.items[item])
            pairs = np.unique(np.stack((np.searchsorted(starts, places, side="right") - 1, np.repeat(np.arange(len(firsts)), sizes))), axis=1)
            for text, phrase in pairs.T.tolist():
                items[text] |= named[phrase]
    return counts, starts, np.cumsum(hit)[: len(symbols)] > 0, items


def spans_of(text: bytes, hit: np.ndarray) -> list[tuple[int, int]]:
    """Start and end, in code points, of each run of hit words in ``text``."""
    change = np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))
    found = [m.span() for m in WORD.finditer(text.translate(LOWER))]
    characters = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    runs = zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1), strict=True)
    return [(int(characters[found[a][0]]), int(characters[found[b - 1][1]])) for a, b in runs]


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, overlapping ones as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def hit_words(text: bytes, spans: list[tuple[int, int]]) -> int:
    letters = text.decode(errors="replace")
    return sum(len(letters[a:b].encode().translate(FOLD).split()) for a, b in spans)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Benchmark passages in every row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of some
    ``window`` consecutive item words; an item with fewer is one phrase),
    ``items`` (the ids of items found, as strings) and ``spans`` (start and end in
    characters of the passages to remove). Null texts have no words, null items
    are skipped. The benchmark reaches the tasks in blocks of bounded size, each of
    which is searched for in all documents.
    """
    spoken = benchmark.select(F.col(item_col).cast("string").alias("item"), text_bytes(item_text_col).alias("text")).where("item is not null")
    size = spoken.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    id_type = docs.schema[id_col].dataType.simpleString()
    found = "items array<string>, spans array<struct<start: int, end: int>>"
    pair = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def finder(phrases: Phrases, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("text").to_pylist()
                counts, starts, hit, found_items = search_shard(texts, phrases)
                items, spans = batch.column("items").to_pylist(), batch.column("spans").to_pylist()
                hits = np.zeros(len(texts), dtype=np.int64)
                for i, text in enumerate(texts):
                    own = found_items.get(i, ())
                    if own:
                        words = hit[starts[i] : starts[i] + counts[i]]
                        items[i] = sorted({*items[i], *own})
                        more = spans_of(text, words)
                        hits[i] = words.sum() if not spans[i] else 0
                        spans[i] = merged([*((s["start"], s["end"]) for s in spans[i]), *more])
                    else:
                        spans[i] = [(s["start"], s["end"]) for s in spans[i]]
                    if spans[i] and not hits[i]:
                        hits[i] = hit_words(text, spans[i])
                arrays = [batch.column("doc_id"), pa.array(counts), pa.array(hits), pa.array(items, pa.list_(pa.string()))]
                arrays.append(pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], pa.list_(pair)))
                names = ["doc_id", "n_words", "n_hit", "items", "spans"]
                if not last:
                    arrays, names = [*arrays, batch.column("text")], [*names, "text"]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

        return run

    out = docs.select(F.col(id_col).alias("doc_id"), text_bytes(text_col).alias("text"))
    out = out.withColumns({"items": F.array().cast("array<string>"), "spans": F.array().cast("array<struct<start: int, end: int>>")})
    for block in range(blocks):
        rows = spoken.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        last = block == blocks - 1
        schema = f"doc_id {id_type}, n_words long, n_hit long, {found}" + ("" if last else ", text binary")
        out = out.mapInArrow(finder(Phrases([(r["item"], bytes(r["text"])) for r in rows], window), last), schema)
    return out


def check_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = find_passages(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

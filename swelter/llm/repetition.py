"""Texts that repeat themselves, judged by the repeated substrings in a suffix array.

In a suffix array, the longest repeat that starts at a word is the longest
common prefix with one of the two neighbouring suffixes. All repeats of some
length are joined into spans; a text fails if they cover too much of it or if
one repeat is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.llm.suffixes import suffix_array
from swelter.llm.tables import read_table, text_bytes

MIN_WORDS = 50
# Words from which on a repeated substring counts.
REPEAT_WORDS = 8
MAX_COVERED = 0.2
MAX_LONGEST = 100
# Words handled together; a longer text is handled alone.
BLOCK_WORDS = 300_000
SYMBOLS = [c.encode() for c in "#*$%&|<>"]
SPACES = [c.encode() for c in " \t\n\r\x0b\x0c"]
BASE = np.uint64(0x9E3779B97F4A7C15)


class PrefixSums:
    """Compares stretches of a word sequence by sums of weighted random numbers."""

    def __init__(self, words: np.ndarray):
        codes = np.random.default_rng(5).integers(1, 2**63, size=int(words.max(initial=0)) + 1, dtype=np.uint64)
        self.power = np.cumprod(np.concatenate(([np.uint64(1)], np.full(len(words), BASE))), dtype=np.uint64)
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(codes[words] * self.power[:-1], dtype=np.uint64)))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether ``length`` words from ``a`` equal those from ``b`` (where ``a`` < ``b``)."""
        return (self.sums[a + length] - self.sums[a]) * self.power[b - a] == self.sums[b + length] - self.sums[b]


def covered_words(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in some stretch."""
    marks = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(marks)[:n] > 0


def repeats(words: np.ndarray, counts: np.ndarray, repeat_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each text: words in 3-word windows that recur, words in longer repeats, and the longest repeat.

    ``words`` numbers the words of all texts in a row, ``counts`` says how many
    each text has. Repeats lie within one text.
    """
    n, owner = len(words), np.repeat(np.arange(len(counts)), counts)
    end = np.repeat(np.cumsum(counts), counts)
    if not n:
        return (np.zeros(len(counts), dtype=np.int64),) * 3
    order = suffix_array(owner * (int(words.max()) + 1) + words)
    a, b = np.minimum(order[1:], order[:-1]), np.maximum(order[1:], order[:-1])
    compare = PrefixSums(words)

    def sharing(a: np.ndarray, b: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        near = (owner[a] == owner[b]) & (b + length <= end[b])
        a, b = a[near], b[near]
        same = compare.equal(a, b, length)
        return a[same], b[same]

    a, b = sharing(a, b, 3)
    both = np.concatenate((a, b))
    windows = np.bincount(owner, weights=covered_words(both, np.full(len(both), 3), n), minlength=len(counts))
    a, b = sharing(a, b, repeat_words)
    low, high = np.full(len(a), repeat_words), end[b] - b
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = compare.equal(a, b, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    covered = np.bincount(owner, weights=covered_words(np.concatenate((a, b)), np.concatenate((low, low)), n), minlength=len(counts))
    longest = np.zeros(len(counts), dtype=np.int64)
    np.maximum.at(longest, owner[a], low)
    return windows.astype(np.int64), covered.astype(np.int64), longest


def repetition_report(docs: DataFrame, repeat_words: int = REPEAT_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word, symbol, line and repetition counts of every row of ``docs``.

    ``covered_words`` counts the words inside repeated substrings of at least
    ``repeat_words`` words, ``longest_repeat`` the words of the longest one. Null,
    empty and blank texts have zero in all columns.
    """
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat"]

    def measured(ids: list, texts: list[bytes], split: list[list[bytes]], kind: pa.DataType) -> pa.RecordBatch:
        numbers: dict[bytes, int] = {}
        counts = np.array([len(w) for w in split], dtype=np.int64)
        words = np.fromiter((numbers.setdefault(w, len(numbers)) for found in split for w in found), dtype=np.int64, count=int(counts.sum()))
        letters, symbols, lines = [], [], []
        for text in texts:
            letters.append(len(text.decode(errors="replace")) - sum(map(text.count, SPACES)))
            symbols.append(sum(map(text.count, SYMBOLS)))
            spoken = [line for line in text.split(b"\n") if line.strip()]
            lines.append(len(spoken) - len(set(spoken)))
        columns = [pa.array(ids, type=kind), *map(pa.array, (counts, letters, symbols, lines, *repeats(words, counts, repeat_words)))]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, held, ids, texts, split = batch.schema.field(0).type, 0, [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append(doc_id)
                texts.append(text)
                split.append(text.split())
                held += len(split[-1])
                if held >= BLOCK_WORDS:
                    yield measured(ids, texts, split, kind)
                    held, ids, texts, split = 0, [], [], []
            if ids:
                yield measured(ids, texts, split, kind)

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{n} long" for n in names[1:])
    return docs.select(F.col(id_col).alias("doc_id"), text_bytes(text_col).alias("text")).mapInArrow(run, schema)


def judge_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of every document, whether it fails the basic rules, and whether it is kept."""
    report = repetition_report(read_table(spark, source_dir, "documents"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    repetitive = (F.col("covered_words") > MAX_COVERED * F.col("n_words")) | (F.col("longest_repeat") > MAX_LONGEST)
    return report.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~repetitive).alias("kept"), "covered_words", "longest_repeat",
    )

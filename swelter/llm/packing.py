"""Packing token sequences by minimum bin slack.

Documents longer than the window fill whole windows first. What remains of
each document is a length below the window. For the longest remainder still
open, a subset-sum over the other remainders' lengths, kept as the bits of one
integer, finds the multiset that fills its window closest to capacity; the
counts of that multiset are traced back and used as often as the lengths last.

Each task packs its own documents in blocks of bounded size. Remainders that a
block cannot place tightly wait for the next block. Where too many of them wait,
and at the end of the task, they are cut to fill their windows, so each task has one
loose sequence at most and no data is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.llm.encoding import encoder, tokenizer_path
from swelter.llm.tables import read_table

WINDOW = 4096
# Tokens a task holds before it packs them.
BLOCK_TOKENS = 4_000_000
END_ID = 2
# Empty places a sequence may have.
TIGHT = 8

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths, within ``counts``, whose sum comes closest to ``room``.

    Bit n of ``sums`` is set if some multiset adds up to n. Lengths join from
    the longest down, until the room can be filled exactly.
    """
    mask = (1 << (room + 1)) - 1
    sums, layers = 1, []
    for length in sorted((n for n, c in counts.items() if c and n <= room), reverse=True):
        before, left, step = sums, counts[length], 1
        while left and step * length <= room:
            step = min(step, left)
            sums |= (sums << (step * length)) & mask
            left, step = left - step, step * 2
        layers.append((length, before))
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, before in reversed(layers):
        used = 0
        while not before >> (total - used * length) & 1:
            used += 1
        if used:
            chosen[length] = used
            total -= used * length
    return chosen


def plan_windows(counts: dict[int, int], window: int) -> Iterator[tuple[dict[int, int], int]]:
    """Multisets of lengths for one window each, and how many windows take them.

    Uses up ``counts``; lengths that would leave a window loose stay in it.
    """
    waiting: dict[int, int] = {}
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fill(counts, window - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        if window - sum(n * c for n, c in chosen.items()) > TIGHT:
            waiting[longest] = counts.pop(longest)
            continue
        times = min(counts[n] // c for n, c in chosen.items())
        for n, c in chosen.items():
            counts[n] -= times * c
            if not counts[n]:
                del counts[n]
        yield chosen, times
    counts.update(waiting)


class Packer:
    """Packs the documents of one task; ``pieces`` collects finished rows."""

    def __init__(self, window: int, first_sequence: int):
        self.window = window
        self.sequence = first_sequence
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.pieces: list[tuple] = []

    def _place(self, members: Iterable[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in members:
            self.pieces.append((doc_id, start, len(ids) // 4, ids, total, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1

    def add(self, doc_id: object, ids: bytes) -> None:
        total, step = len(ids) // 4, self.window
        for start in range(0, total, step):
            piece = (doc_id, start, ids[4 * start : 4 * (start + step)], total)
            if total - start >= step:
                self._place([piece])
            else:
                self.open[total - start].append(piece)

    def pack(self, final: bool) -> None:
        counts = {n: len(found) for n, found in self.open.items() if found}
        for chosen, times in plan_windows(counts, self.window):
            for _ in range(times):
                self._place([self.open[n].pop() for n, c in chosen.items() for _ in range(c)])
        if final or self.waiting() > BLOCK_TOKENS // 2:
            self._cut_to_fit()

    def waiting(self) -> int:
        """Tokens of the remainders that have no place yet."""
        return sum(n * len(found) for n, found in self.open.items())

    def _cut_to_fit(self) -> None:
        """Place all remainders, longest first, each cut where its window ends."""
        members, room = [], self.window
        for length in sorted(self.open, reverse=True):
            for doc_id, start, ids, total in self.open[length]:
                while ids:
                    part, ids = ids[: 4 * room], ids[4 * room :]
                    members.append((doc_id, start, part, total))
                    start, room = start + len(part) // 4, room - len(part) // 4
                    if not room:
                        self._place(members)
                        members, room = [], self.window
        if members:
            self._place(members)
        self.open.clear()


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of every document's ids with their place in packed sequences.

    ``ids`` holds a piece's ids as little-endian 32-bit integers; each document
    ends in ``end_id``. A null or empty text is that id alone. Repeated rows
    are packed once each; an empty table gives no pieces.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, {PIECES}"
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        packer, held, kinds = Packer(window, TaskContext.get().partitionId() << 33), 0, None

        def finished() -> Iterator[pa.RecordBatch]:
            rows, packer.pieces = packer.pieces, []
            for i in range(0, len(rows), 2000):
                columns = list(zip(*rows[i : i + 2000], strict=True))
                arrays = [pa.array(c, type=t) for c, t in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            kinds = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                packer.add(doc_id, ids)
                held += len(ids) // 4
                if held >= BLOCK_TOKENS:
                    packer.pack(final=False)
                    yield from finished()
                    held = packer.waiting()
        packer.pack(final=True)
        yield from finished()

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def pack_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(read_table(spark, source_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

"""Token ids on disk, each document compressed by itself with a shared dictionary.

Short documents compress badly alone. A zstandard dictionary trained on
serialised id arrays gives each of them the corpus's common id sequences, so a
document can be read without its neighbours and still be small.

A token store is a folder with two Parquet tables:

* ``dictionary``: the dictionary, its SHA-256 and the bytes per id (one row);
* ``segments``: about a megabyte of compressed documents per row, in id order,
  with the dictionary's hash and an index of ids, offsets and token counts.
  ``part`` and ``segment`` give the order of segments.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.llm.encoding import encoder, tokenizer_path
from swelter.llm.tables import new_folder, read_table

# The dictionary is fitted on about this many documents, drawn from the whole table.
SAMPLE_DOCUMENTS = 2000
DICTIONARY_BYTES = 64 * 1024
# A long document gives this many pieces of so many ids, spread over its whole length.
PIECES, PIECE_IDS = 4, 4096
SEGMENT_BYTES = 1 << 20
END_ID = 0


def training_pieces(ids: bytes) -> list[bytes]:
    """The 32-bit ids of a short document, or equally spaced pieces of a long one from its start to its end."""
    size = 4 * PIECE_IDS
    if len(ids) <= PIECES * size:
        return [ids]
    starts = [(len(ids) - size) // 4 * i // (PIECES - 1) * 4 for i in range(PIECES)]
    return [ids[start : start + size] for start in starts]


def train_dictionary(docs: DataFrame, tokenizer: str, sample: int = SAMPLE_DOCUMENTS, text_col: str = "text") -> bytes:
    """A dictionary for id arrays, from a random sample of ``docs``; empty if there is too little text."""
    rows = docs.count()
    drawn = docs.select(text_col).sample(min(1.0, sample / max(rows, 1)), seed=7).limit(2 * sample)

    def serialised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        for batch in batches:
            texts = [known.encode(text or "") for text in batch.column(0).to_pylist()]
            ids = [narrow(piece, known.size) for text in texts for piece in training_pieces(text)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], names=["ids"])

    samples = [bytes(r["ids"]) for r in drawn.mapInArrow(serialised, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [s for s in samples if s]).as_bytes()
    except (zstandard.ZstdError, ValueError):  # fewer samples than a dictionary needs
        return b""


def id_bytes(vocabulary: int) -> int:
    return 2 if vocabulary <= 1 << 16 else 4


def narrow(ids: bytes, vocabulary: int) -> bytes:
    """Little-endian 32-bit ids in as few bytes as the vocabulary needs."""
    return np.frombuffer(ids, "<u4").astype(f"<u{id_bytes(vocabulary)}").tobytes()


def codec(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every text of ``docs``, each with ``end_id`` appended, as a token store.

    Documents are stored in ascending id order, nulls first. A null text counts
    as empty; repeated rows are stored once each; an empty table gives a store
    without segments.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer, text_col=text_col)
    digest, width = hashlib.sha256(dictionary).hexdigest(), id_bytes(encoder(tokenizer).size)
    spark.createDataFrame([(digest, width, bytearray(dictionary))], "sha256 string, id_bytes int, dictionary binary").coalesce(1).write.parquet(f"{folder}/dictionary")
    id_type = docs.schema[id_col].dataType.simpleString()
    end = end_id.to_bytes(4, "little")
    names = ["part", "segment", "tokens_before", "dictionary_sha256", "first_id", "last_id", "doc_ids", "offsets", "n_tokens", "payload"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, compress = encoder(tokenizer), zstandard.ZstdCompressor(level=3, **codec(dictionary)).compress
        part, segment, before = TaskContext.get().partitionId(), 0, 0
        doc_ids, offsets, counts, frames, size, kind = [], [0], [], [], 0, None

        def finished() -> pa.RecordBatch:
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.string(), kind, kind, pa.list_(kind), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            row = [part, segment, before, digest, doc_ids[0], doc_ids[-1], doc_ids, offsets, counts, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], type=t) for v, t in zip(row, kinds, strict=True)], names=names)

        for batch in batches:
            kind = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = known.encode(text.as_py() or "") + end
                frames.append(compress(narrow(ids, known.size)))
                size += len(frames[-1])
                doc_ids.append(doc_id)
                offsets.append(size)
                counts.append(len(ids) // 4)
                if size >= SEGMENT_BYTES:
                    yield finished()
                    segment, before = segment + 1, before + sum(counts)
                    doc_ids, offsets, counts, frames, size = [], [0], [], [], 0
        if doc_ids:
            yield finished()

    schema = (
        f"part int, segment int, tokens_before long, dictionary_sha256 string, first_id {id_type}, last_id {id_type}, "
        f"doc_ids array<{id_type}>, offsets array<long>, n_tokens array<long>, payload binary"
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    in_order = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_order.mapInArrow(run, schema).write.option("compression", "uncompressed").parquet(f"{folder}/segments")


def read_tokens(spark: SparkSession, folder: str, first_id: object = None, last_id: object = None) -> DataFrame:
    """Documents of a token store: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian 32-bit integers. With ``first_id`` and ``last_id`` only the
    segments that can hold those documents are read, and only their frames
    are decompressed.
    """
    kept = spark.read.parquet(f"{folder}/dictionary").first()
    dictionary, digest, width = bytes(kept["dictionary"]), kept["sha256"], kept["id_bytes"]
    segments = spark.read.parquet(f"{folder}/segments")
    id_type = segments.schema["first_id"].dataType.simpleString()
    # One row per written part: how many ids lie in the parts before it.
    totals = segments.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))
    if first_id is not None:
        segments = segments.where(F.col("last_id") >= F.lit(first_id))
    if last_id is not None:
        # Rows without id come first, so a segment that starts with one can hold any id up to its last.
        segments = segments.where(F.col("first_id").isNull() | (F.col("first_id") <= F.lit(last_id)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(**codec(dictionary)).decompress
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if row["dictionary_sha256"] != digest:
                    raise ValueError(f"segment {row['part']}/{row['segment']} was written with another dictionary")
                at, out = row["tokens_before"], []
                payload = memoryview(row["payload"])
                for doc_id, lo, hi, n in zip(row["doc_ids"], row["offsets"], row["offsets"][1:], row["n_tokens"], strict=False):
                    wanted = (first_id is None or (doc_id is not None and doc_id >= first_id)) and (last_id is None or (doc_id is not None and doc_id <= last_id))
                    if wanted:
                        ids = np.frombuffer(decompress(payload[lo:hi]), f"<u{width}").astype("<u4").tobytes()
                        out.append((row["part"], doc_id, at, n, ids))
                    at += n
                kinds = [pa.int32(), batch.schema.field("first_id").type, pa.int64(), pa.int64(), pa.binary()]
                columns = list(zip(*out, strict=True)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=t) for c, t in zip(columns, kinds, strict=True)], names=["part", "doc_id", "start_in_part", "n_tokens", "ids"]
                )

    found = segments.mapInArrow(run, f"part int, doc_id {id_type}, start_in_part long, n_tokens long, ids binary")
    return found.join(F.broadcast(parts), "part").select("doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def encode_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document's ids as a token store and read it back, with a checksum of each document's ids."""
    folder = new_folder(spark, "tokens")
    write_tokens(read_table(spark, source_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"))
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

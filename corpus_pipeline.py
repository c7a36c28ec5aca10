"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame; the next
one reads what it wrote. All but the last return the columns of ``documents``.
``run`` applies them to the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.llm import decontamination, line_dedup, near_duplicates, packing, quality
from swelter.llm.encoding import tokenizer_path
from swelter.llm.tables import drop_ids, read_table, stored, with_row_key


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the rule ensemble rejects."""
    ensemble = quality.train(docs, read_table(spark, source_dir, "labels"))
    scored = quality.with_score(docs, ensemble, "__score")
    return scored.where(scored["__score"] >= quality.THRESHOLD).drop("__score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop lines that match an earlier line, and texts of which nothing is left."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    keyed, key = with_row_key(docs)
    found = decontamination.find_passages(keyed, read_table(spark, source_dir, "benchmark"), id_col=key)
    contaminated = stored(found.where("n_hit > 0").select(F.col("doc_id").alias(key)), "contaminated")
    return drop_ids(keyed, contaminated, key).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the remaining documents' token ids into sequences."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``; returns the packed pieces."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs

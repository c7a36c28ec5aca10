from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from swelter.llm.sharding import assign_shards, ring_points, spread_overflow


def test_shards_are_full_gapless_and_differ_by_one_row(spark, odd_documents):
    rows = assign_shards(odd_documents, shards=7).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == odd_documents.count()
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 7
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in odd_documents.collect()}
    assert all((r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 16, zlib.crc32(texts[r["doc_id"]])) for r in rows)


def test_one_more_shard_moves_few_rows(spark):
    ids = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("").alias("text"))
    before = {r["doc_id"]: r["shard"] for r in assign_shards(ids, shards=20).collect()}
    after = {r["doc_id"]: r["shard"] for r in assign_shards(ids, shards=21).collect()}
    moved = sum(before[i] != after[i] for i in before)
    assert 20_000 / 21 <= moved < 0.2 * 20_000


def test_overflow_goes_clockwise_to_the_next_shard_with_room():
    # Points 0 to 3 belong to shards 0, 1, 0, 2; shard 0 is full after two rows.
    plan = spread_overflow([3, 1, 1, 0], [0, 1, 0, 2], [2, 1, 2])
    assert plan == [(0, 0, 0, 0), (0, 2, 2, 0), (1, 0, 1, 0), (2, 0, 2, 1)]


def test_points_of_a_shard_stay_when_another_joins():
    few, many = ring_points(3, 8), ring_points(4, 8)
    assert set(zip(*map(list, few), strict=True)) < set(zip(*map(list, many), strict=True))


def test_no_documents(no_documents):
    assert assign_shards(no_documents).count() == 0

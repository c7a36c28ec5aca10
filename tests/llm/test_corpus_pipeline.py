from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from swelter.llm.tables import new_folder
from tests.llm.conftest import SCHEMA


def test_stages_over_odd_tables(spark, odd_dir):
    pieces = corpus_pipeline.run(spark, odd_dir)
    assert 0 < pieces.select("doc_id").distinct().count() < 1000
    assert pieces.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 4096


def test_stages_return_the_columns_of_documents(spark, odd_documents, no_documents):
    folder = new_folder(spark, "tables")
    spark.createDataFrame([(1, "w1 w2 w3")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    clashing = odd_documents.withColumns({"score": F.lit(1), "words": F.lit("x"), "fingerprint": F.lit(2), "line": F.lit(3)})
    for docs in (clashing, no_documents):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, folder).columns == docs.columns
            stage(spark, docs, folder).count()


def test_rows_that_share_an_id_or_have_none_are_judged_one_by_one(spark):
    folder = new_folder(spark, "tables")
    passage = " ".join(f"q{i}" for i in range(30))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    own = {name: " ".join(f"{name}{i}" for i in range(30)) for name in "abcdef"}
    clean = [(7, own["a"]), (7, own["b"]), (7, own["a"]), (None, own["c"]), (None, own["d"]), (None, own["c"]), (None, f"{own['e']}\n{own['f']}")]

    def left(stage, rows):
        docs = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows], SCHEMA)
        return Counter((r["doc_id"], r["text"]) for r in stage(spark, docs, folder).collect())

    assert left(corpus_pipeline.drop_benchmark_passages, [*clean, (None, passage), (7, passage)]) == Counter(clean)
    assert left(corpus_pipeline.drop_repeated_lines, clean) == Counter(set(clean))
    assert left(corpus_pipeline.drop_near_duplicates, clean) == Counter(set(clean))

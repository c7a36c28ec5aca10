from __future__ import annotations

import random

from pyspark.sql import functions as F

from swelter.llm.quality import Rule, fit_rules, held_out, train, tree_paths, with_score
from tests.llm.conftest import documents


def test_rules_tell_shouting_from_prose_in_held_out_texts(spark):
    rng = random.Random(7)
    words = [f"{a}{b}" for a in "bcdfgh" for b in ("ana", "ore", "ith", "un")]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(400)]
    texts = [t if i % 3 else t.upper().replace(" ", "!! ") for i, t in enumerate(texts)]
    docs = documents(spark, [*texts, None, ""])
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality")).limit(400)
    scored = with_score(docs, train(docs, labels)).where(held_out()).where("doc_id < 400").collect()
    right = sum((r["score"] >= 0.5) == (r["doc_id"] % 3 != 0) for r in scored)
    assert len(scored) > 50 and right >= 0.95 * len(scored)
    everything = with_score(docs, train(docs, labels))
    assert everything.columns == [*docs.columns, "score"] and everything.where("score between 0 and 1").count() == 402


def test_nothing_to_learn_from(spark, no_documents):
    docs = documents(spark, ["good text", None])
    labels = spark.createDataFrame([(0, None), (None, 1)], "doc_id long, quality int")
    assert [r["score"] for r in with_score(docs, train(docs, labels)).collect()] == [0.5, 0.5]
    assert with_score(no_documents, fit_rules(spark.createDataFrame([], "label int, statistics struct<log_bytes: double>"))).count() == 0


def test_paths_of_a_printed_tree():
    printed = """Model with 1 trees
  Tree 0 (weight 1.0):
    If (feature 0 <= 1.5)
     If (feature 1 > 2.0)
      Predict: 0.0
     Else (feature 1 <= 2.0)
      Predict: 1.0
    Else (feature 0 > 1.5)
     Predict: 1.0"""
    a, b = ("log_bytes", "<=", 1.5), ("log_words", ">", 2.0)
    assert list(tree_paths(printed)) == [(a,), (a, b), (a, ("log_words", "<=", 2.0)), (("log_bytes", ">", 1.5),)]


def test_a_rule_needs_all_its_conditions(spark):
    rule = Rule((("a", ">", 1.0), ("b", "<=", 2.0)))
    rows = spark.createDataFrame([(2.0, 2.0), (2.0, 3.0), (1.0, 1.0)], "a double, b double").select(F.struct("a", "b").alias("s"))
    assert [r[0] for r in rows.select(rule.holds("s")).collect()] == [True, False, False]

from __future__ import annotations

import random

from swelter.llm.line_dedup import drop_repeated_lines, near_copies, repeated_lines, sharing_rare_tokens
from tests.llm.conftest import documents


def edited(rng, line, vocabulary):
    words = line.split()
    for _ in range(rng.randint(0, 3)):
        words[rng.randrange(len(words))] = rng.choice(vocabulary)
    return " ".join(words)


def matches(texts, similarity=0.8):
    """Every later line with all earlier lines that match it."""
    lines = [(i, n, set(line.split(" ")) - {""}) for i, t in enumerate(texts) for n, line in enumerate((t or "").split("\n"))]
    lines = [x for x in lines if x[2]]
    found = {}
    for k, (i, n, words) in enumerate(lines):
        same = {(j, m) for j, m, other in lines[:k] if len(words & other) >= similarity * len(words | other) - 1e-9}
        if same:
            found[i, n] = same
    return found


def test_removed_lines_equal_brute_force(spark, no_documents):
    rng = random.Random(8)
    vocabulary = [f"v{i}" for i in range(300)]
    seeds = [" ".join(rng.choices(vocabulary, k=rng.choice([rng.randint(1, 40), 60, 90]))) for _ in range(30)]
    texts = ["\n".join(edited(rng, rng.choice(seeds), vocabulary) for _ in range(rng.randint(1, 6))) for _ in range(120)]
    texts += [None, "", " \n\n ", "a  b\n", seeds[0], seeds[0]]
    expected = matches(texts)
    for reach in (2, 16):
        rows = repeated_lines(documents(spark, texts), reach=reach).collect()
        found = {(r["doc_id"], r["line"]): (r["of_doc_id"], r["of_line"]) for r in rows}
        assert len(rows) == len(found) and found.keys() == expected.keys()
        assert all(original in expected[place] for place, original in found.items())
    assert repeated_lines(no_documents).count() == 0


def test_a_line_with_one_word_changed_in_its_middle_matches(spark):
    words = [f"v{i}" for i in range(20)]
    texts = [" ".join(words), " ".join([*words[:10], "other", *words[11:]])]
    assert [tuple(r) for r in repeated_lines(documents(spark, texts)).collect()] == [(1, 0, 0, 0)]


def test_texts_lose_only_repeated_lines(spark, odd_documents, no_documents):
    texts = ["first line here\nsecond one", "first line here\n\nnew words", "second one", None, "", "\n"]
    kept = drop_repeated_lines(documents(spark, texts))
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {0: texts[0], 1: "\nnew words", 3: None, 4: "", 5: "\n"}
    assert drop_repeated_lines(odd_documents).columns == odd_documents.columns
    assert drop_repeated_lines(no_documents).count() == 0


def test_lines_with_many_near_copies_meet_few_others(spark):
    common = [f"v{i}" for i in range(40)]
    texts = [" ".join([*common, f"own{i}"]) for i in range(400)]
    found = {r["doc_id"]: r["of_doc_id"] for r in repeated_lines(documents(spark, texts)).collect()}
    assert found.keys() == set(range(1, 400)) and all(earlier < later for later, earlier in found.items())
    place = "struct(id as doc_id, 0 as line) as place"
    rows = spark.range(400).selectExpr(place, "41 as n", "0L as low", "1L << cast(id % 64 as int) as high", "array(1, 2) as ends")
    assert 399 <= near_copies(rows, 0.8, reach=16).count() <= 2 * 399


def test_words_to_meet_under_are_shuffled_once(spark):
    place = "struct(id as doc_id, 0 as line) as place"
    sought = "cast(id % 2 as int) as sought"
    rows = spark.range(100).selectExpr(place, "10 as n", "0L as low", "0L as high", sought, "array(cast(id as int) div 4, -1 - cast(id as int)) as prefix")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = sharing_rare_tokens(rows, 0.8)
        found = {(r["later"]["doc_id"], r["earlier"]["doc_id"]) for r in pairs.collect()}
        plan = pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == {(x, y) for x in range(1, 100, 2) for y in range(x // 4 * 4, x)}
    assert "ReusedExchange" in plan

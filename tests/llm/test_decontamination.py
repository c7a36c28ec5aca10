from __future__ import annotations

import pickle
import random
import re

import numpy as np

from swelter.llm.decontamination import FMIndex, Phrases, find_passages
from swelter.llm.suffixes import suffix_array
from tests.llm.conftest import documents

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(text, items, window):
    found, hit, own = set(), set(), words(text)
    for item, phrase in items:
        spoken = words(phrase)
        for i in range(max(1, len(spoken) - window + 1) if spoken else 0):
            part = spoken[i : i + window]
            for at in range(len(own) - len(part) + 1):
                if own[at : at + len(part)] == part:
                    found.add(str(item))
                    hit |= {*range(at, at + len(part))}
    return len(own), len(hit), sorted(found)


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(1)
    for n in (0, 1, 2, 50, 300):
        keys = [rng.randint(0, 3) for _ in range(n)]
        assert suffix_array(np.array(keys, dtype=np.int64)).tolist() == sorted(range(n), key=lambda i: keys[i:])


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(2)
    text = np.append(rng.integers(0, 4, 500), 0)
    index = FMIndex(text, 4)
    for phrase in ([1], [2, 3], [1, 1, 2], [3, 2, 1, 3], [4]):
        low, high = index.search(np.array([phrase]))
        places = sorted(index.locate(np.arange(low[0], high[0])).tolist())
        assert places == [i for i in range(len(text)) if text[i : i + len(phrase)].tolist() == phrase]


def test_passages_equal_brute_force(spark, odd_documents):
    rng = random.Random(5)
    texts = [r["text"] for r in odd_documents.where("length(text) > 30").limit(20).collect()]
    items = [(i, " ".join(t.split()[a : a + rng.randint(1, 12)])) for i, t in enumerate(texts) for a in (0, 4)]
    items += [(77, None), (78, ""), (79, "no id here")]
    docs = odd_documents.unionByName(documents(spark, [f"É, {texts[0].upper()}! {texts[1]}", "no  ID\nhere; no id here"], 900))
    benchmark = spark.createDataFrame([*items, (None, "w1")], "item_id long, text string")
    by_id = {r["doc_id"]: r["text"] for r in docs.collect()}
    for block_bytes in (1 << 20, 300):
        rows = find_passages(docs, benchmark, window=5, block_bytes=block_bytes).collect()
        assert len(rows) == docs.count()
        for r in rows:
            text = by_id[r["doc_id"]]
            assert (r["n_words"], r["n_hit"], r["items"]) == plain(text, items, 5)
            assert sum(len(words(text[s["start"] : s["end"]])) for s in r["spans"]) == r["n_hit"]


def test_a_large_benchmark_takes_few_bytes_a_word():
    rng = random.Random(6)
    items = [(str(i), " ".join(f"w{rng.randrange(5000)}" for _ in range(200)).encode()) for i in range(1000)]
    phrases = Phrases(items, 10)
    assert len(pickle.dumps(phrases)) < 6 * 200_000
    parts = list(phrases.windows())
    assert sum(len(owners) for _, owners in parts) == 1000 * 191


def test_empty_tables(spark, odd_documents, no_documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(odd_documents, nothing).where("n_hit > 0").count() == 0
    assert find_passages(no_documents, nothing).count() == 0

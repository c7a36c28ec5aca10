from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from swelter.llm.filter_audit import COUNTS, audit_filters
from tests.llm.conftest import SCHEMA

LABELS = "doc_id long, quality int, toxic int"


def fails(i, text, rows):
    words = text.encode().split()
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows),
    }


def brute_force(rows, good, toxic):
    expected, shapley = {}, Counter()
    for part in {lang or "" for _, _, lang in rows}:
        docs = [(i, fails(i, t or "", rows)) for i, t, lang in rows if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, start=1):
                lost = [i for i, f in left if f[name]]
                gone = sum(f[name] for _, f in docs) - len(lost)
                left = [(i, f) for i, f in left if not f[name]]
                alone = sum(f[name] and sum(f.values()) == 1 for _, f in docs)
                expected[part, order, step] = (len(left), len(lost), gone, alone, sum(i in good for i in lost), sum(i in toxic for i in lost))
                shapley[part, name] += len(lost)
    return {(p, o, s): (*counts, shapley[p, o[s - 1]]) for (p, o, s), counts in expected.items()}


def test_audit_equals_applying_every_order(spark):
    rng = random.Random(3)
    words = [f"v{i}" for i in range(400)] + ["ÄÖ", "naïve", "日本"]
    texts = [None, "", "A", " \x0b\n", "# x"]
    for _ in range(60):
        some = rng.choices(words, k=rng.choice([99, 100, 101, 130]))
        some = rng.choice([some, [w.upper() for w in some], some[:60] * 2, [*some, "50%"], [*some, "", "\t"]])
        texts.append(rng.choice([" ".join(some), *texts]))
    rows = [(i, t, rng.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]
    rows += [(7, texts[7], "de"), (None, texts[7], "en"), (None, "", None)]
    docs = spark.createDataFrame([(i, t, lang, "made up", 0) for i, t, lang in rows], SCHEMA)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 60, 2)]
    labels += [(7, 0, 0), (7, 1, 0), (10_000, 1, 1), (None, 1, 1)]
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    got = audit_filters(docs, spark.createDataFrame(labels, LABELS)).collect()
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in [*COUNTS, "shapley"]) for r in got}
    expected = brute_force(rows, good, toxic)
    assert len(got) == len(found) == 3 * 600 and found == expected
    assert audit_filters(docs.limit(0), spark.createDataFrame([], LABELS)).count() == 0

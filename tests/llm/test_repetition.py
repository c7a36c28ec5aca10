from __future__ import annotations

import random

from swelter.llm.repetition import repetition_report
from tests.llm.conftest import documents


def covered(spoken, length):
    """Words in windows of ``length`` that occur twice, and the longest repeat from that length on."""
    marks, longest = set(), 0
    for i in range(len(spoken)):
        for j in range(i):
            n = 0
            while i + n < len(spoken) and spoken[i + n] == spoken[j + n]:
                n += 1
            if n >= length:
                marks |= {*range(i, i + n), *range(j, j + n)}
                longest = max(longest, n)
    return len(marks), longest


def plain(text):
    spoken = (text or "").split()
    lines = [line for line in (text or "").split("\n") if line.split()]
    repeated = covered(spoken, 8)
    return (
        len(spoken), sum(map(len, spoken)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), covered(spoken, 3)[0], *repeated,
    )


def test_counts_equal_brute_force(spark, odd_documents, no_documents):
    rng = random.Random(6)
    texts = [None, "", " \n ", "é # é # é", "a\na\n\n\nb\na"]
    texts += ["".join(rng.choice("ab#é") + rng.choice(" \n") for _ in range(rng.randint(1, 90))) for _ in range(40)]
    once = " ".join(f"u{i}" for i in range(25))
    texts += [f"{once} x {once} y {once[:40]}", f"{once}\n{once}\n{once}"]
    rows = repetition_report(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == [plain(t) for t in texts]
    assert repetition_report(odd_documents).count() == odd_documents.count()
    assert repetition_report(no_documents).count() == 0

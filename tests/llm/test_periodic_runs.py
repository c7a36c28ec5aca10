from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import pytest

from swelter.llm.periodic_runs import periodic_runs, run_report, runs_of_texts
from tests.llm.conftest import documents


def brute_force(words):
    """All runs, by trying every period and dropping stretches that have a smaller one."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts(seed, n):
    """Texts with repeated stretches of many periods, nested and overlapping ones among them."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        words = []
        for _ in range(rng.randint(0, 4)):
            unit = rng.choices([f"w{i}" for i in range(rng.choice([1, 2, 3, 50]))], k=rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 40, 130, 300]))
            stretch = unit * rng.randint(1, 9)
            words += stretch[: len(stretch) - rng.randint(0, len(unit) - 1)]
            words += rng.choices([f"w{i}" for i in range(60)], k=rng.randint(0, 30))
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_brute_force(seed):
    texts = made_up_texts(seed, 40)
    found = [runs for _, runs in runs_of_texts([t.encode() for t in texts])]
    expected = [brute_force(t.split()) for t in texts]
    assert found == expected and sum(map(len, expected)) > 20


def test_limits_of_a_run():
    assert [r for _, r in runs_of_texts([b"a " * 23, b"a " * 24, b"a b c d e f g h i " * 2 + b"a b c d e f g h", b"a b c d e f g h i " * 3])] == [[], [(0, 24, 1)], [], [(0, 27, 9)]]
    long = b" ".join([b"w%d" % (i % 5000) for i in range(20_000)])
    assert [r for _, r in runs_of_texts([long, b"", b"a " * 50_000])] == [[(0, 20_000, 5000)], [], [(0, 50_000, 1)]]


def test_report_of_odd_documents(spark, odd_documents, no_documents):
    texts = made_up_texts(9, 12) + [None, "", " \n", "a b " * 30, "x " * 24 + "y z " * 12]
    rows = {r["doc_id"]: r for r in run_report(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words, row = (text or "").replace("\n", " ").split(" "), rows[i]
        words = [w for w in words if w]
        runs = brute_force(words)
        dropped = {k for a, n, q in runs for k in range(a + q, a + n)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        exponent = None if best[0] is None else 1000 * best[1] // best[2]
        listed, kept = "".join(f"{a},{n},{q}\n" for a, n, q in runs), " ".join(w for k, w in enumerate(words) if k not in dropped)
        expected = (i, len(runs), *best, exponent, *(hashlib.sha256(t.encode()).hexdigest() for t in (listed, kept)))
        assert tuple(row) == expected
    assert periodic_runs(odd_documents).count() == odd_documents.count()
    assert run_report(no_documents).count() == 0

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from swelter.llm import embedding_links
from swelter.llm.embedding_links import link_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, vec string"


def brute_force(rows, similarity=0.93):
    """Links and component of each row, by comparing all of them."""
    units = {}
    for i, v, label in rows:
        if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            units[i] = label, np.asarray(v, dtype=np.float32).astype(float) / np.linalg.norm(np.asarray(v, dtype=np.float32).astype(float))
    links = {i: set() for i, _, _ in rows}
    for i, (a, u) in units.items():
        links[i] = {j for j, (b, w) in units.items() if i != j and a == b and len(u) == len(w) and u @ w >= similarity}
    component = {}
    for i in sorted(links):
        waiting = [i]
        while waiting:
            j = waiting.pop()
            if j not in component:
                component[j] = i
                waiting += links[j]
    return {i: (len(links[i]), component[i]) for i in links}


def made_up_vectors(seed=5, size=24):
    """Groups of near copies at several distances, lone vectors and unusable ones."""
    rng = np.random.default_rng(seed)
    vectors = []
    for _ in range(40):
        centre = rng.standard_normal(size)
        for _ in range(rng.integers(1, 12)):
            vectors.append((centre + rng.standard_normal(size) * rng.choice([0.0, 0.05, 0.15])).tolist())
    rows = [(i, v, int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    n = len(rows)
    odd = [None, [], [0.0] * size, [None, *[1.0] * (size - 1)], [math.nan] * size, [math.inf] * size, [1.0], [2.0], [3.0, 1.0]]
    rows += [(n + i, v, 1) for i, v in enumerate(odd)] + [(n + 20, vectors[0], None), (n + 21, vectors[0], None)]
    return rows


def found(spark, rows):
    result = link_embeddings(spark.createDataFrame([(*r, "clashing name") for r in rows], SCHEMA)).collect()
    assert len(result) == len(rows) and all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in result)
    return {r["vec_id"]: (r["n_links"], r["component_id"]) for r in result}


def test_links_equal_brute_force(spark):
    rows = made_up_vectors()
    got, expected = found(spark, rows), brute_force(rows)
    total = sum(n for n, _ in expected.values())
    assert total > 300 and all(got[i][0] <= n for i, (n, _) in expected.items())
    assert sum(n for n, _ in got.values()) >= 0.95 * total
    assert Counter(i for i in got if got[i][1] == expected[i][1]).total() >= 0.95 * len(rows)


def test_crowded_filters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "CELL_ROWS", 8)
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(24)
    rows = [(i, (centre + 0.01 * rng.standard_normal(24)).tolist(), 1) for i in range(60)]
    assert found(spark, rows) == {i: (59, 0) for i in range(60)}


def test_rows_without_an_id_of_their_own(spark):
    same = [1.0, 2.0, 3.0]
    rows = [(7, same, 1), (7, same, 1), (None, same, 1), (None, [3.0, -1.0, 0.0], 1)]
    table = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    result = sorted(map(tuple, link_embeddings(table).collect()), key=str)
    assert result == sorted([(7, 2, 7, True), (7, 2, 7, True), (None, 2, 7, False), (None, 0, None, True)], key=str)
    assert link_embeddings(table.limit(0)).count() == 0

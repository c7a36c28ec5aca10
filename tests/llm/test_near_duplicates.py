from __future__ import annotations

import random

import numpy as np
import xxhash

from swelter.llm.near_duplicates import VantageTree, drop_near_duplicates, fingerprint_links, link_clusters, near_duplicate_groups, simhash, tree_masks


def plain_simhash(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    joined = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in joined]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, bits):
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                root[find(i)] = find(j)
    groups = {}
    for i, d in enumerate(ids):
        if d is not None:
            groups[find(i)] = min(groups.get(find(i), d), d)
    return [groups.get(find(i)) for i in range(len(ids))]


def scattered(n, seed):
    """Random fingerprints with chains of neighbours a few bits apart."""
    rng = random.Random(seed)
    out = [rng.getrandbits(64) for _ in range(n)]
    for _ in range(2 * n):
        out.append(out[rng.randrange(len(out))] ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    return list(dict.fromkeys(out))


def test_groups_equal_brute_force(odd_documents):
    rows = near_duplicate_groups(odd_documents).collect()
    texts = {r["doc_id"]: r["text"] for r in odd_documents.collect()}
    prints = [plain_simhash(texts[r["doc_id"]]) for r in rows]
    assert [r["fingerprint"] % 2**64 for r in rows] == prints and len(rows) == odd_documents.count()
    assert [r["component_id"] for r in rows] == plain_components([r["doc_id"] for r in rows], prints, 4)


def test_links_reach_every_neighbour_for_any_number_of_bands(spark):
    prints = scattered(150, 1)
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    expected = plain_components(signed, prints, 4)
    for bands, shard_size in ((1, 40), (2, 40), (5, 40), (None, 40)):
        table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
        links = fingerprint_links(table, 4, bands, shard_size).collect()
        assert all(((a ^ b) % 2**64).bit_count() for a, b in links)
        groups = {p: {p} for p in signed}
        for a, b in links:
            if groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for p in groups[b]:
                    groups[p] = groups[a]
        assert [min(groups[p]) for p in signed] == expected


def test_more_fingerprints_take_more_bits_and_keep_every_pair():
    rng = random.Random(3)
    before = 0
    for rows, trees in ((10**6, 5), (10**8, 15), (10**11, 35)):
        masks = tree_masks(rows, 4, 4000)
        bits = min(m.bit_count() for m in masks)
        assert len(masks) == trees and bits > before and rows / 2**bits <= 4000
        before = bits
        for _ in range(2000):
            apart = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(not apart & m for m in masks)


def test_shards_stay_small_among_many_fingerprints():
    # Whole trees over two or three bands, grown on a sample, part points that one band can't.
    points = np.unique(np.random.default_rng(4).integers(0, 2**64, 60_000, dtype=np.uint64))
    for mask in tree_masks(len(points), 4, 4):
        tree = VantageTree(points[::2], mask, len(points) // 40)
        assert max(len(rows) for _, rows in tree.search(points, 0)) < 40 * 20


def test_search_reaches_every_leaf_with_a_neighbour():
    points = np.array(scattered(200, 2), dtype=np.uint64)
    tree = VantageTree(points, 2**64 - 1, 12)
    home = {int(points[i]): leaf for leaf, rows in tree.search(points, 0) for i in rows}
    reached = {(int(points[i]), leaf) for leaf, rows in tree.search(points, 4) for i in rows}
    assert tree.leaves > 4 and len(home) == len(points)
    for a in map(int, points):
        assert all((a, home[b]) in reached for b in map(int, points) if (a ^ b).bit_count() <= 4)


def test_clusters_of_a_dense_shard():
    points = np.unique(np.array([1 << a | 1 << b for a in range(30) for b in range(30)], dtype=np.uint64))
    members, roots = link_clusters(points, 4)
    assert len(members) == len(points) and len(set(roots.tolist())) == 1


def test_one_document_stays_of_each_group(spark, odd_documents, no_documents):
    assert simhash(b"") == simhash(b" \n") == 0
    groups = {r["component_id"] for r in near_duplicate_groups(odd_documents).collect()}
    kept = drop_near_duplicates(odd_documents)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == odd_documents.columns and len(ids) == len(set(ids)) and set(ids) == groups
    assert drop_near_duplicates(no_documents).count() == 0

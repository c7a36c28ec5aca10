"""Suffix arrays of integer sequences by prefix doubling."""

from __future__ import annotations

import numpy as np


def suffix_array(keys: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``keys`` in ascending order.

    Suffixes that agree in their first ``width`` keys form a group, ranked by
    the place of its first member; each round orders the groups that are left
    by the rank of what follows, so the width doubles. Only those groups are
    sorted again.
    """
    n = len(keys)
    order = np.argsort(keys, kind="stable")
    rank = np.empty(n, dtype=np.int64)
    ranked = keys[order]
    first = np.concatenate(([True], ranked[1:] != ranked[:-1])) if n else np.zeros(0, dtype=bool)
    heads = np.flatnonzero(first)
    rank[order] = np.repeat(heads, np.diff(np.append(heads, n)))
    grouped = np.repeat(np.diff(np.append(heads, n)) > 1, np.diff(np.append(heads, n)))
    places, width = np.flatnonzero(grouped), 1
    while len(places):
        members = order[places]
        after = members + width
        follow = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        pair = rank[members] * (n + 1) + follow
        by_pair = np.argsort(pair, kind="stable")
        members, pair = members[by_pair], pair[by_pair]
        order[places] = members
        heads = np.flatnonzero(np.concatenate(([True], pair[1:] != pair[:-1])))
        sizes = np.diff(np.append(heads, len(pair)))
        rank[members] = np.repeat(places[heads], sizes)
        places = places[np.repeat(sizes > 1, sizes)]
        width *= 2
    return order

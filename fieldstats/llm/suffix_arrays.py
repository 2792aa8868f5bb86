"""Suffix arrays of byte strings and the common prefixes of neighbours in them."""

from __future__ import annotations

import numpy as np


def words_at(data: np.ndarray, count: int, order: str = "<") -> np.ndarray:
    """The eight bytes from each of the first ``count`` places as one number: a
    view, which takes no memory of its own."""
    return np.ndarray(count, f"{order}u8", np.ascontiguousarray(data), strides=(1,))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Places of a text (as bytes) in the order of what follows them.

    Beyond its end the text counts as continued by zeros, and places that are
    equal then keep their order. This is Larsson and Sadakane's refinement: the
    first eight bytes give groups, and each round sorts only groups of several
    places, by the groups that their places reach as many bytes further on. So a
    round doubles the bytes compared.
    """
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    total = len(text) + 8
    first = words_at(padded, total, ">").astype(np.uint64)
    order = np.argsort(first, kind="stable")
    starts = np.diff(first[order], prepend=first[order[0]] + np.uint64(1)) != 0
    places = np.arange(total)
    group = np.empty(total, np.int64)
    group[order] = np.maximum.accumulate(np.where(starts, places, 0))
    compared = 8
    while compared < total:
        alone = starts & np.append(starts[1:], True)
        at = np.flatnonzero(~alone)
        if not len(at):
            break
        members = order[at]
        key = group[members] * total + group[np.minimum(members + compared, total - 1)]
        sorting = np.argsort(key, kind="stable")
        order[at], key = members[sorting], key[sorting]
        starts[at] = np.diff(key, prepend=-1) != 0
        group[order[at]] = np.maximum.accumulate(np.where(starts[at], at, 0))
        compared *= 2
    return order[order < len(text)]


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int, stride: int = 8) -> np.ndarray:
    """How many bytes each place of a suffix array shares with the one before it,
    ``limit`` at most.

    By Kasai's rule a place shares at most one byte less with its neighbour than
    the place before it in the text does with its own. So only every
    ``stride``-th place is compared from its first byte on, all of them at once;
    then each next place goes on from what is known.
    """
    size = len(text)
    words = words_at(np.concatenate([text, np.zeros(limit + 16, np.uint8)]), size + limit + 8)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(size, np.int64)
    for offset in range(min(stride, size)):
        place = np.arange(offset, size, stride)
        if offset:
            shared[place] = np.maximum(shared[place - 1] - 1, 0)
        place = place[before[place] >= 0]
        while len(place):
            known = shared[place]
            differing = words[place + known] ^ words[before[place] + known]
            equal_bits = np.bitwise_count((differing & -differing) - np.uint64(1))  # 64 where nothing differs
            shared[place] = np.minimum(known + equal_bits // 8, limit)
            place = place[(differing == 0) & (shared[place] < limit)]
    shared[before < 0] = 0
    return shared[order]

"""Suffix order and longest common prefixes of integer sequences."""

from __future__ import annotations

import numpy as np

#: Letters below this need no smaller numbers before three of them go into one 64-bit key.
SMALL = 1 << 20


def classes(keys: np.ndarray) -> np.ndarray:
    """Number equal keys alike, in their order."""
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def suffix_order(letters: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort all suffixes by prefix doubling.

    Returns the suffix array and, for every level j, the class of the 2**j letters that begin
    at each place: equal numbers mean equal letters. The last level tells every suffix apart
    from all others.
    """
    n = len(letters)
    rank = classes(letters)
    levels = [rank]
    order = np.argsort(rank, kind="stable")
    width = 1
    while n:
        sizes = np.bincount(rank, minlength=1)
        shared = sizes[rank] > 1
        if not shared.any():
            break
        follow = np.zeros(n, np.int64)
        follow[: max(n - width, 0)] = rank[width:] + 1
        # Only suffixes that are still tied are sorted again, within their own places.
        slots = np.flatnonzero(shared[order])
        tied = order[slots]
        tied = tied[np.lexsort((follow[tied], rank[tied]))]
        order[slots] = tied
        new = np.ones(n, bool)
        new[1:] = (rank[order[1:]] != rank[order[:-1]]) | (follow[order[1:]] != follow[order[:-1]])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new) - 1
        levels.append(rank)
        width *= 2
    return order, levels


def common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Longest common prefix of each suffix in order with the one before it (0 for the first)."""
    n = len(order)
    length = np.zeros(n, np.int64)
    if n < 2:
        return length
    left, right = order[:-1].copy(), order[1:].copy()
    for j in range(len(levels) - 1, -1, -1):
        inside = np.flatnonzero((left < n) & (right < n))
        same = inside[levels[j][left[inside]] == levels[j][right[inside]]]
        left[same] += 1 << j
        right[same] += 1 << j
        length[1:][same] += 1 << j
    return length


def repeat_lengths(letters: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest stretch that begins there and occurs elsewhere too.

    Suffixes that share a prefix stand next to each other, so each one's innermost interval of
    common prefixes is as deep as the longer of its two neighbours' prefixes.
    """
    order, levels = suffix_order(letters)
    prefix = common_prefixes(order, levels)
    found = np.zeros(len(letters), np.int64)
    found[order] = np.maximum(prefix, np.append(prefix[1:], 0))
    return found


def dense(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Numbers from 1 in the order of the keys, and how many there are."""
    values, numbers = np.unique(keys, return_inverse=True)
    return numbers + 1, len(values)


def difference_cover_order(letters: np.ndarray) -> np.ndarray:
    """The suffix array of positive integers, by the difference cover {1, 2} modulo 3.

    Sorts the triples that begin at places 1 and 2 modulo 3, orders these suffixes by recursion on
    the triples' names unless the names differ already, and merges in the suffixes between them.
    """
    n = len(letters)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: letters[i:].tolist()), np.int64)
    t, size = (letters, int(letters.max())) if letters.max() < SMALL else dense(letters)
    t = np.concatenate((t, np.zeros(4, np.int64)))
    pair = t[:-1] * (size + 1) + t[1:]
    if (size + 1) ** 2 * (n + 4) >= 2**63:
        pair = dense(pair)[0]
    # A last, empty suffix keeps the two halves of the recursion's sequence apart.
    first, second = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate((first, second))
    names, different = dense(pair[sample] * (size + 1) + t[sample + 2])
    if different < len(sample):
        order = difference_cover_order(names)
    else:
        order = np.argsort(names)
    rank = np.zeros(n + 4, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sample = sample[order]
    sample = sample[sample < n]

    rest = np.arange(0, n, 3)
    by_one = lambda i: t[i] * (n + 4) + rank[i + 1]
    by_two = lambda i: pair[i] * (n + 4) + rank[i + 2]
    rest = rest[np.argsort(by_one(rest))]
    ahead = np.searchsorted(by_one(sample[sample % 3 == 1]), by_one(rest))
    ahead += np.searchsorted(by_two(sample[sample % 3 == 2]), by_two(rest))
    place = np.arange(len(rest)) + ahead
    merged = np.zeros(n, np.int64)
    merged[place] = rest
    free = np.ones(n, bool)
    free[place] = False
    merged[free] = sample
    return merged


def equal_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether `length` (at least 8) bytes from each place in order equal those from the place before it."""
    same = np.zeros(len(order), bool)
    if len(order) < 2:
        return same
    packed = np.zeros(len(text), np.uint64)
    for k in range(8):
        packed[: len(text) - k] |= text[k:].astype(np.uint64) << np.uint64(8 * k)
    left = np.arange(1, len(order))
    for at in [*range(0, length - 8, 8), length - 8]:
        left = left[packed[order[left] + at] == packed[order[left - 1] + at]]
    same[left] = True
    return same

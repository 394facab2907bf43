"""Suffix arrays by the difference-cover method, in vectorised steps."""

from __future__ import annotations

import numpy as np


def _dense(values: np.ndarray) -> np.ndarray:
    """Ranks from 1 of values; equal values share a rank."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    ranks = np.empty(len(values), np.int64)
    ranks[order] = 1 + np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
    return ranks


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number for each pair, ordered as the pairs are."""
    width = int(right.max(initial=0)) + 1
    if int(left.max(initial=0)) + 1 > (2**63 - 1) // width:
        left, right = _dense(left), _dense(right)
        width = int(right.max(initial=0)) + 1
    return left * width + right


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (integers of 1 or more) in sorted order.

    Suffixes at positions not divisible by 3 are the sample: triples are sorted and named, and the
    text of names is sorted by recursion if names repeat. The other suffixes are ordered by their
    first unit and the sampled suffix after it, and then merged into the sample.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    padded = np.concatenate([text.astype(np.int64), np.zeros(4, np.int64)])
    ones, twos = np.arange(1, n + 1 if n % 3 == 1 else n, 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    names = _dense(_pairs(_pairs(padded[sample], padded[sample + 1]), padded[sample + 2]))
    if names.max() < len(sample):
        order = suffix_array(names)
        names[order] = np.arange(1, len(sample) + 1)
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names
    zeros = np.arange(0, n, 3)
    zeros = zeros[np.argsort(_pairs(padded[zeros], rank[zeros + 1]), kind="stable")]

    ones, twos = ones[np.argsort(rank[ones])], twos[np.argsort(rank[twos])]
    both = _pairs(np.concatenate([padded[zeros], padded[ones]]), np.concatenate([rank[zeros + 1], rank[ones + 1]]))
    before = np.searchsorted(both[len(zeros):], both[: len(zeros)])
    heads = np.concatenate([zeros, twos])
    both = _pairs(_pairs(padded[heads], padded[heads + 1]), rank[heads + 2])
    before = before + np.searchsorted(both[len(zeros):], both[: len(zeros)])
    merged = np.full(n + (n % 3 == 1), -1, np.int64)
    merged[before + np.arange(len(zeros))] = zeros
    merged[merged < 0] = sample[np.argsort(names)]
    return merged[merged < n]

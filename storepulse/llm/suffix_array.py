"""Suffix arrays by induced sorting, and their common prefixes, on NumPy arrays.

Suffixes are classified by whether they are smaller than the next one.  The
leftmost smaller ones are sorted by their substrings, and where these repeat,
recursively by twice as many substrings at a time.  All other suffixes follow from
them in two scans.  A scan takes as many suffixes at once as it can before one of
them places another among them.
"""

from __future__ import annotations

import numpy as np


def _is_smaller(t: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that begins a place later; true for the last."""
    decided = np.append(t[:-1] != t[1:], True)
    less = np.append(t[:-1] < t[1:], True)
    nearest = np.where(decided, np.arange(len(t)), len(t))
    return less[np.minimum.accumulate(nearest[::-1])[::-1]]


def _ranks_of_equals(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place among equal values, where each value begins, how often it occurs) in a sorted array."""
    new = np.ones(len(ordered) + 1, bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:-1])
    starts = new.nonzero()[0]
    sizes = starts[1:] - starts[:-1]
    return np.arange(len(ordered)) - starts[:-1].repeat(sizes), starts[:-1], sizes


def _scan(sa: np.ndarray, t: np.ndarray, wanted: np.ndarray, free: np.ndarray) -> None:
    """From the front, let each suffix put the one before it, if wanted, on its letter's next free place."""
    done, size = 0, 256
    while done < len(sa):
        block = sa[done:done + size]
        source = np.flatnonzero(block > 0)
        source = source[wanted[block[source] - 1]]
        ready = len(block)
        if len(source):
            before = block[source] - 1
            order = np.argsort(t[before], kind="stable")
            letters = t[before][order]
            rank, _, _ = _ranks_of_equals(letters)
            places = free[letters] + rank
            ready = min(ready, int(places.min()) - done)
            kept = source[order] < ready
            sa[places[kept]] = before[order][kept]
            free += np.bincount(letters[kept], minlength=len(free))
        size = min(2 * size, 1 << 16) if ready == len(block) else max(64, 2 * ready)
        done += ready


def _induce(t: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in theirs."""
    sizes = np.bincount(t)
    ends = np.cumsum(sizes)
    sa = np.full(len(t), -1, np.int64)
    ordered = leftmost[np.argsort(t[leftmost], kind="stable")]
    rank, _, counts = _ranks_of_equals(t[ordered])
    sa[ends[t[ordered]] - np.repeat(counts, counts) + rank] = ordered
    _scan(sa, t, ~smaller, ends - sizes)
    filled = sa >= 0
    filled[filled] = smaller[sa[filled]]
    filled[0] = False
    sa[filled] = -1
    _scan(sa[::-1], t, smaller, len(t) - ends)
    return sa


def _names(t: np.ndarray, places: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """A number for each substring from one leftmost smaller suffix to the next, in order; equal ones share it."""
    length = np.ones(len(t), np.int64)
    length[places[:-1]] = np.diff(places) + 1
    sizes = length[ordered]
    alike = np.flatnonzero(sizes[1:] == sizes[:-1])
    own = sizes[alike]
    starts = np.cumsum(own) - own
    steps = np.arange(own.sum()) - np.repeat(starts, own)
    equal = t[np.repeat(ordered[alike], own) + steps] == t[np.repeat(ordered[alike + 1], own) + steps]
    new = np.ones(len(ordered), np.int64)
    new[0] = 0
    if len(alike):
        new[alike + 1] = ~np.logical_and.reduceat(equal, starts)
    return np.cumsum(new)


def _order_of_names(names: np.ndarray, reach: int = 1) -> np.ndarray:
    """The order of the suffixes of ``names``, each of which stands for ``reach`` neighbouring substrings."""
    if names.max() + 1 == len(names):
        order = np.empty(len(names), np.int64)
        order[names] = np.arange(len(names))
        return order
    # Names of twice the reach: the own one, then that of the substrings that follow.
    following = np.append(names[reach:] + 1, np.zeros(min(reach, len(names)), np.int64))
    pairs = names * (len(names) + 1) + following
    order = np.argsort(pairs, kind="stable")
    wider = np.empty(len(names), np.int64)
    wider[order] = np.cumsum(np.append(False, pairs[order[1:]] != pairs[order[:-1]]))
    return _order_of_names(wider, 2 * reach)


def suffix_array(t: np.ndarray) -> np.ndarray:
    """The places of all suffixes of ``t`` in order.  Its last value must be 0, and no other one may be."""
    if len(t) < 2:
        return np.arange(len(t))
    # Short integers are sorted in linear time.
    t = t.astype(np.uint16) if t.max() < 1 << 16 else t
    smaller = _is_smaller(t)
    is_leftmost = np.append(False, smaller[1:] & ~smaller[:-1])
    places = np.flatnonzero(is_leftmost)
    found = _induce(t, smaller, places)
    ordered = found[is_leftmost[found]]
    names = _names(t, places, ordered)
    if names[-1] + 1 < len(names):
        named = np.empty(len(t), np.int64)
        named[ordered] = names
        ordered = places[_order_of_names(named[places])]
    return _induce(t, smaller, ordered)


def common_prefixes(t: np.ndarray, sa: np.ndarray, step: int = 32) -> np.ndarray:
    """How many values each suffix shares with the one before it in ``sa``.

    In text order a suffix shares one value less than its left neighbour did, unless
    the values on the left of both differ.  Only there are suffixes compared.
    """
    above = np.full(len(t), -1, np.int64)
    above[sa[1:]] = sa[:-1]
    places = np.arange(len(t))
    fresh = (above <= 0) | (places == 0)
    fresh |= t[places - 1] != t[np.maximum(above, 1) - 1]
    shared = np.zeros(len(t), np.int64)
    padded = np.append(t, np.arange(-1, -step - 1, -1))
    open_ = np.flatnonzero(fresh & (above >= 0))
    while len(open_):
        a, b = open_ + shared[open_], above[open_] + shared[open_]
        equal = np.stack([padded[a + i] == padded[b + i] for i in range(step)], axis=1)
        run = np.where(equal.all(axis=1), step, equal.argmin(axis=1))
        shared[open_] += run
        open_ = open_[run == step]
    last = np.maximum.accumulate(np.where(fresh, places, 0))
    return np.maximum(shared[last] - (places - last), 0)[sa]

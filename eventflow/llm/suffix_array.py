"""Suffix arrays by induced sorting, in whole-array steps.

A suffix is small (S) if it is less than the one after it, else large (L).  The
leftmost small suffixes of each run cut the text into short substrings; once those
suffixes are in order, two linear passes over the first characters induce the order of
all others, a bucket at a time.  Positions take four bytes, so a text must stay below 2^31.
"""

from __future__ import annotations

import numpy as np

#: Most characters of a substring in one name: 7 codes of 9 bits fit a word.
NAMED = 7


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes of ``text``: values from 1 to 254, closed by a single 0."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    small = _small(text)
    cuts = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    return _induced(text, small, _sorted_cuts(text, small, cuts))


def _small(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is less than the next; runs of one character take the type after them."""
    differs = np.append(text[1:] != text[:-1], True)
    less = np.append(text[:-1] < text[1:], True)
    ends = np.flatnonzero(differs)
    return np.repeat(less[ends], np.diff(ends, prepend=-1))


def _sorted_cuts(text: np.ndarray, small: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The leftmost small suffixes in order.

    Each substring up to the next cut gets a name that keeps their order; long ones
    are named in pieces.  Names of neighbours are then paired and renamed, so names
    cover twice as much each time, until all differ.
    """
    gaps = np.diff(cuts, append=np.int32(len(text)))
    pieces = -(-gaps // (NAMED - 1))
    firsts = np.cumsum(pieces, dtype=np.int32) - pieces
    within = np.arange(pieces.sum(), dtype=np.int32) - np.repeat(firsts, pieces)
    starts = np.repeat(cuts, pieces) + (NAMED - 1) * within
    stops = np.append(starts[1:], np.int32(len(text) - 1))
    codes = 2 * text.astype(np.int16) + small + np.int16(1)
    names = np.zeros(len(starts), np.int64)
    for k in range(NAMED):
        at = starts + k
        names = (names << 9) | np.where(at <= stops, codes[np.minimum(at, len(text) - 1)], 0)
    del codes, stops, at, gaps, pieces, firsts
    names, order = _ranks(names)
    step = 1
    while names[order[-1]] < len(names) - 1:
        pairs = names * (len(names) + 1)
        pairs[:-step] += names[step:] + 1
        names, order = _ranks(pairs)
        step *= 2
    return starts[order[(within == 0)[order]]]


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) != 0)
    return ranks, order


def _induced(text: np.ndarray, small: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost small ones in order."""
    buckets = int(text.max()) + 1
    bounds = np.searchsorted(text[cuts], np.arange(buckets + 1))
    large = _pass(text, ~small, range(buckets), [cuts[a:b] for a, b in zip(bounds, bounds[1:])])
    # The second pass goes from the largest suffix down, so its buckets are in reverse.
    low = _pass(text, small, range(buckets - 1, -1, -1), [found[::-1] for found in large])
    # Nothing comes before the closing 0 that could induce it.
    low[0] = np.append(low[0], np.int32(len(text) - 1))
    return np.concatenate([part for a, b in zip(large, low) for part in (a, b[::-1])])


def _pass(text: np.ndarray, wanted: np.ndarray, order: range, seeds: list[np.ndarray]) -> list[np.ndarray]:
    """Induce the ``wanted`` suffixes of every bucket, in scanning order.

    A suffix in place puts the one before it into the next free place of that one's
    bucket.  Within its own bucket that may go on for as long as a character repeats.
    """
    waiting: list[list[np.ndarray]] = [[] for _ in order]
    found: list[np.ndarray] = [np.empty(0, np.int32)] * len(waiting)

    def put(places: np.ndarray, bucket: int) -> np.ndarray:
        before = places[places > 0] - 1
        before = before[wanted[before]]
        chars = text[before]
        same = chars == bucket
        own, before, chars = before[same], before[~same], chars[~same]
        by_char = np.argsort(chars, kind="stable")
        before, chars = before[by_char], chars[by_char]
        starts = np.flatnonzero(np.diff(chars, prepend=-1)) if len(chars) else chars
        for a, b in zip(starts, [*starts[1:], len(chars)]):
            waiting[chars[a]].append(before[a:b])
        return own

    for bucket in order:
        parts = waiting[bucket]
        new = np.concatenate(parts) if parts else found[bucket]
        parts.clear()
        rounds = [new]
        while new.size:
            new = put(new, bucket)
            rounds.append(new)
        found[bucket] = np.concatenate(rounds)
        put(seeds[bucket], bucket)
    return found


def common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each position, the length its suffix shares with the one before it in order.

    In text order this falls by one from a position to the next unless the characters
    before the two suffixes differ, so only those positions are compared.
    """
    before = np.zeros(len(text), np.int32)
    before[suffixes[1:]] = suffixes[:-1]
    compared = np.ones(len(text), bool)
    compared[1:] = (text[:-1] != text[before[1:] - 1]) | (before[1:] == 0)
    compared[suffixes[0]] = False
    at = np.flatnonzero(compared)
    padded = np.concatenate([text.astype("<u2"), np.zeros(8, "<u2")])
    words = np.ndarray(len(text) + 4, "<u8", padded, strides=(2,))
    shared = np.zeros(len(text), np.int32)
    mine, other, length = at, before[at], np.zeros(len(at), np.int64)
    while len(at):
        differ = words[np.minimum(mine + length, len(text))] ^ words[np.minimum(other + length, len(text))]
        going = differ == 0
        low = differ[~going]
        shared[at[~going]] = length[~going] + np.bitwise_count((low & -low) - np.uint64(1)) // 16
        at, mine, other, length = at[going], mine[going], other[going], length[going] + 4
    shared[suffixes[0]] = 0
    places = np.arange(len(text), dtype=np.int32)
    reach = np.where(compared, shared + places, np.int32(0))
    return np.maximum(np.maximum.accumulate(reach) - places, 0)

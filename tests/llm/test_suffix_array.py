"""Suffix order and common prefixes against plain sorting."""

import tracemalloc

import numpy as np
import pytest

from eventflow.llm.suffix_array import common_prefixes, suffix_array


def shared(a, b):
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


@pytest.mark.parametrize("letters,length,seed", [(1, 30, 0), (2, 200, 1), (2, 1, 2), (3, 300, 3), (250, 300, 4), (4, 0, 5)])
def test_order_and_prefixes_equal_plain_sorting(letters, length, seed):
    rng = np.random.default_rng(seed)
    for repeat in range(30):
        text = rng.integers(1, letters + 1, length)
        text = np.concatenate([text, np.tile(text[:length // 3], repeat % 4), [letters] * (repeat % 20), [0]]).astype(np.int16)
        plain = text.tolist()
        order = sorted(range(len(plain)), key=lambda i: plain[i:])
        found = suffix_array(text)
        assert found.tolist() == order
        expected = {b: shared(plain[a:], plain[b:]) for a, b in zip(order, order[1:])} | {order[0]: 0}
        assert common_prefixes(text, found).tolist() == [expected[i] for i in range(len(plain))]


def test_memory_stays_small():
    """A task holds one such array beside its texts."""
    rng = np.random.default_rng(6)
    text = np.append(rng.integers(1, 27, 200_000), 0).astype(np.int16)
    tracemalloc.start()
    try:
        common_prefixes(text, suffix_array(text))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 70 * len(text)

"""Removed bytes against counting every window of all texts."""

import random
from collections import Counter

import pytest

from eventflow.llm import repeats
from eventflow.llm.repeats import without_repeats


def plain(texts, length):
    texts = [(t or "").encode() for t in texts]
    windows = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    rows = []
    for t in texts:
        gone = {i + k for i in range(len(t) - length + 1) if windows[t[i:i + length]] > 1 for k in range(length)}
        runs = sum(i in gone and i - 1 not in gone for i in range(len(t)))
        rows.append((len(t), len(gone), runs, bytes(b for i, b in enumerate(t) if i not in gone)))
    return rows


def made_up(rng, letters, size):
    return "".join(rng.choice(letters) for _ in range(size))


@pytest.mark.parametrize("length,seed", [(40, 1), (64, 2), (100, 3)])
def test_every_repeated_window_goes(spark, length, seed):
    rng = random.Random(seed)
    shared = [made_up(rng, "abcdé \n", rng.randint(length - 3, 3 * length)) for _ in range(12)]
    texts = [None, "", "short", "a" * 500, "ab" * 200, "x" * length, "é" * 300, "x" * (length - 1)]
    for k in range(60):
        parts = [made_up(rng, "abcdefghij ", rng.randint(0, 150)) for _ in range(3)]
        texts.append(parts[0] + rng.choice(shared) + parts[1] + rng.choice(shared)[rng.randint(0, 9):] + parts[2])
    base = made_up(rng, "klmnop ", 900)
    texts += [base, base] + [base[:k * 17] + "#" + base[k * 17:] for k in range(1, 30)]
    docs = spark.createDataFrame([(i if i % 9 else None, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, size int")
    got = [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs, length).collect()]
    assert Counter(got) == Counter(plain(texts, length))
    assert without_repeats(docs.limit(0), length).count() == 0


def test_a_widely_shared_passage_is_split_over_tasks(spark, monkeypatch):
    """Around a passage in every text all segments differ; no suffix array gets all of one hash."""
    limit, in_shard = 5000, repeats._repeats_in_shard

    def bounded(shard, length):
        assert shard.groupby("hash")["size"].sum().max() <= limit
        return in_shard(shard, length)

    monkeypatch.setattr(repeats, "SHARD_BYTES", limit)
    monkeypatch.setattr(repeats, "_repeats_in_shard", bounded)
    rng = random.Random(4)
    passage = made_up(rng, "abcdefgh ", 150)
    texts = [made_up(rng, "abcdefgh ", 130) + passage + made_up(rng, "abcdefgh ", 130) for _ in range(150)]
    texts += ["ab" * 3000, "ab" * 2900 + "c", made_up(rng, "xyz", 300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs, 64).collect()]
    assert Counter(got) == Counter(plain(texts, 64))

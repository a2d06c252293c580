"""The bucketed ordered scans equal a plain per-key replay in Python.

Bucket widths here are tiny, so nearly every row sits near a bucket boundary
and the carried summaries are exercised; one key dominates to mimic a hot key.
"""

import random

import pytest
from pyspark.sql import functions as F

from eventflow.operators import ordered


def _rows(seed, n=120):
    rnd = random.Random(seed)
    orders = rnd.sample(range(1, 10 * n), n)
    rows = []
    for o in orders:
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        value = rnd.choice([None, 1, 2, 3, 5, 8])
        flag = rnd.random() < 0.3
        rows.append((key, o, value, flag))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k string, o long, v long, f boolean")


def _by_key(rows):
    out = {}
    for r in sorted(rows, key=lambda r: r[1]):
        out.setdefault(r[0], []).append(r)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("width", [1, 3, 50])
def test_running_sum_and_count(spark, seed, width):
    rows = _rows(seed)
    df = _frame(spark, rows)
    out = ordered.running_sum(df, ["k"], ["o"], ordered.seq_bucket("o", width),
                              F.coalesce("v", F.lit(0)), "run", total="tot")
    got = {(r.k, r.o): (r.run, r.tot) for r in out.collect()}
    want = {}
    for k, rs in _by_key(rows).items():
        total = sum(r[2] or 0 for r in rs)
        acc = 0
        for r in rs:
            acc += r[2] or 0
            want[(k, r[1])] = (acc, total)
    assert got == want


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("width", [1, 4, 1000])
def test_max_before_global_and_keyed(spark, seed, width):
    rows = _rows(seed)
    df = _frame(spark, rows)
    out = ordered.max_before(df, [], ["o"], ordered.seq_bucket("o", width), F.col("v"), "m")
    got = {r.o: r.m for r in out.collect()}
    want, best = {}, None
    for r in sorted(rows, key=lambda r: r[1]):
        want[r[1]] = best
        if r[2] is not None:
            best = r[2] if best is None else max(best, r[2])
    assert got == want
    inc = ordered.max_before(df, ["k"], ["o"], ordered.seq_bucket("o", width), F.col("v"), "m",
                             inclusive=True)
    got = {(r.k, r.o): r.m for r in inc.collect()}
    want = {}
    for k, rs in _by_key(rows).items():
        best = None
        for r in rs:
            if r[2] is not None:
                best = r[2] if best is None else max(best, r[2])
            want[(k, r[1])] = best
    assert got == want


@pytest.mark.parametrize("seed", [6, 7])
@pytest.mark.parametrize("width", [1, 2, 7, 1000])
@pytest.mark.parametrize("k", [1, 3])
def test_previous_rows(spark, seed, width, k):
    rows = _rows(seed)
    out = ordered.previous_rows(_frame(spark, rows), ["k"], ["o"], ordered.seq_bucket("o", width),
                                ["o", "v"], k, "p")
    got = {(r.k, r.o): [(x.o, x.v) for x in r.p] for r in out.collect()}
    want = {}
    for key, rs in _by_key(rows).items():
        for i, r in enumerate(rs):
            want[(key, r[1])] = [(x[1], x[2]) for x in rs[max(0, i - k):i]]
    assert got == want


@pytest.mark.parametrize("seed", [8, 9])
@pytest.mark.parametrize("width", [1, 5, 1000])
def test_next_match_and_first_values(spark, seed, width):
    rows = _rows(seed)
    df = _frame(spark, rows)
    out = ordered.next_match(df, ["k"], ["o"], ordered.seq_bucket("o", width), F.col("f"), ["o"], "n")
    got = {(r.k, r.o): (r.n.o if r.n else None) for r in out.collect()}
    want = {}
    for key, rs in _by_key(rows).items():
        for i, r in enumerate(rs):
            later = [x[1] for x in rs[i + 1:] if x[3]]
            want[(key, r[1])] = later[0] if later else None
    assert got == want
    first = ordered.first_values(df, ["k"], ["o"], ordered.seq_bucket("o", width), ["v"], "fv")
    got = {(r.k, r.o): r.fv.v for r in first.collect()}
    want = {(key, r[1]): rs[0][2] for key, rs in _by_key(rows).items() for r in rs}
    assert got == want


@pytest.mark.parametrize("seed", [10, 11])
@pytest.mark.parametrize("bucket_ms", [1, 7, 100_000])
def test_gap_sessions(spark, seed, bucket_ms):
    from eventflow.operators.windows import gap_sessions
    rnd = random.Random(seed)
    rows, t = [], {}
    for i in range(150):
        k = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b"])
        t[k] = t.get(k, 0) + rnd.choice([0, 1, 2, 3, 5, 6, 9])   # gaps around the limit of 5
        rows.append((k, i, t[k]))
    df = spark.createDataFrame(rows, "k string, s long, ms long").withColumn(
        "ts", F.timestamp_millis("ms"))
    out = gap_sessions(df, ["k"], "ts", ["ts", "s"], 5, bucket_ms)
    got = {(r.k, r.s): r.session_no for r in out.collect()}
    want = {}
    for key, rs in _by_key([(r[0], (r[2], r[1])) for r in rows]).items():
        n, last = 0, None
        for _, (ms, s) in rs:
            if last is None or ms - last > 5:
                n += 1
            last = ms
            want[(key, s)] = n
    assert got == want

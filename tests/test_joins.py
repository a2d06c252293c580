"""As-of lookups give the same answer whether the version table is broadcast
or merged into a time-ordered scan (the path for version tables too large to
broadcast)."""

import datetime as dt
import random

import pytest

from eventflow.operators.joins import as_of_join


@pytest.mark.parametrize("seed", [1, 2])
def test_broadcast_and_scan_paths_agree(spark, seed):
    rnd = random.Random(seed)
    t0 = dt.datetime(2025, 3, 3)
    rows = [(i, t0 + dt.timedelta(seconds=rnd.randint(0, 5000))) for i in range(300)]
    # versions with ties on the start time, and one before any row
    versions = [(v, t0 + dt.timedelta(seconds=rnd.choice([-10, 0, 100, 100, 2500, 4000, 4000])), f"p{v}")
                for v in range(1, 12)]
    r = spark.createDataFrame(rows, "id long, ts timestamp")
    v = spark.createDataFrame(versions, "rule_id long, effective_ts timestamp, payload string")
    small = as_of_join(r, "ts", v, "effective_ts", "rule_id", ["payload"], "cur")
    large = as_of_join(r, "ts", v, "effective_ts", "rule_id", ["payload"], "cur", max_broadcast_rows=0,
                       bucket_ms=500)
    a = {x.id: (x.cur.rule_id if x.cur else None) for x in small.collect()}
    b = {x.id: (x.cur.rule_id if x.cur else None) for x in large.collect()}
    want = {}
    for i, ts in rows:
        live = [(e, rid) for rid, e, _ in versions if e <= ts]
        want[i] = max(live)[1] if live else None
    assert a == b == want

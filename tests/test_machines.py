"""State machines against a plain replay, with most events on one key."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.operators.machines import replay, running_composition

STEPS = [("idle", "start", "busy"), ("busy", "start", "busy"), ("busy", "stop", "idle"), ("busy", "fail", "broken"),
         ("broken", "repair", "idle")]


def plainly(rows, otherwise):
    table, states, out = {(a, e): b for a, e, b in STEPS}, {}, set()
    for key, order, event in sorted(rows, key=lambda r: r[1]):
        if key is None:
            continue
        state = states.get(key, "idle")
        after = table.get((state, event), otherwise or state)
        out.add((order, state, after, (state, event) in table))
        states[key] = after
    return out


@pytest.mark.parametrize("width,otherwise", [(1, None), (7, "idle"), (50, "off"), (10_000, None)])
def test_equals_a_plain_replay(spark, width, otherwise):
    rng = random.Random(width)
    rows = [("hot" if rng.random() < 0.6 else rng.choice(["a", "b", None]), k,
             rng.choice(["start", "stop", "fail", "repair", "repair", "other", None])) for k in range(400)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, o long, e string")
    got = replay(df, ["k"], ["o"], F.floor(F.col("o") / width), "e", STEPS, "idle", otherwise)
    assert {(r.o, r.state, r.next_state, r.allowed) for r in got.collect()} == plainly(rows, otherwise)


def test_composition_runs_on_over_batches():
    rng = np.random.default_rng(1)
    maps, first = rng.integers(0, 4, (200, 4)), rng.random(200) < 0.03
    first[0] = True
    whole, last, parts = running_composition(maps, first), None, []
    for start in range(0, 200, 9):
        parts.append(running_composition(maps[start:start + 9], first[start:start + 9], last))
        last = parts[-1][-1]
    assert (np.concatenate(parts) == whole).all()
    state = np.arange(4)
    for row, begins, result in zip(maps, first, whole):
        state = row[np.arange(4) if begins else state]
        assert (state == result).all()


def test_ambiguous_tables_are_refused(spark):
    df = spark.createDataFrame([], "k string, o long, e string")
    with pytest.raises(ValueError):
        replay(df, ["k"], ["o"], F.lit(0), "e", [*STEPS, ("idle", "start", "idle")], "idle")
    assert replay(df, ["k"], ["o"], F.lit(0), "e", STEPS, "idle").count() == 0

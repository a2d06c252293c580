"""State machines given as a table of steps, replayed over every key's events.

An event takes each state to another, and what a row of events does is again such a
mapping: the events' mappings one after the other.  So slices of a key are replayed at the
same time, each for every state it may begin in.  The slices' mappings, one row each, then
tell in which state each really began.  A key that holds most of all events is spread over
as many tasks as it has slices.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

#: State, event and next state.
Step = tuple[str, str, str]


def replay(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, event: str,
           steps: Sequence[Step], start: str, otherwise: str | None = None) -> DataFrame:
    """Add ``state`` before each event, ``next_state`` after it, and whether ``steps`` ``allowed`` it.

    Every key begins in ``start`` and takes its events in ``order``, which must be unique
    within a key; ``bucket`` cuts a key into slices and never falls along ``order``.  An
    event that ``steps`` lacks for the present state, a null one included, leads to
    ``otherwise``, or leaves the state as it is if that is None.  Rows with a null key are
    left out.
    """
    if len({step[:2] for step in steps}) < len(steps):
        raise ValueError("a state has two steps for the same event")
    states = list(dict.fromkeys([start, *(s for a, _, b in steps for s in (a, b)), *([otherwise] if otherwise else [])]))
    events = list(dict.fromkeys(e for _, e, _ in steps))
    table = np.tile(np.arange(len(states)) if otherwise is None else np.int64(states.index(otherwise)),
                    (len(events) + 1, 1)) * np.ones((1, len(states)), np.int64)
    allowed = np.zeros(table.shape, bool)
    for a, e, b in steps:
        table[events.index(e), states.index(a)] = states.index(b)
        allowed[events.index(e), states.index(a)] = True

    codes = F.create_map(*[F.lit(x) for k, e in enumerate(events) for x in (e, k)]) if events else F.lit(None)
    code = F.coalesce(F.try_element_at(codes, F.col(event)), F.lit(len(events))) if events else F.lit(0)
    rows = df.dropna(subset=list(keys)).withColumns({"_slice": bucket, "_code": code})
    slices = [*keys, "_slice"]
    rows = _composed(rows, slices, order, "_code", table)
    ends = rows.groupBy(*slices).agg(F.max_by("_after", F.struct(*order)).alias("_map"))
    begins = _composed(ends, keys, ["_slice"], "_map", None).select(*slices, F.get("_before", F.lit(0)).alias("_start"))

    def named(place: Column) -> Column:
        return F.get(F.array(*map(F.lit, states)), place)

    known = F.array(*[F.array(*[F.lit(bool(x)) for x in row]) for row in allowed])
    before, after = F.get("_before", F.col("_start")), F.get("_after", F.col("_start"))
    return rows.join(begins, slices).select(
        *df.columns, named(before).alias("state"), named(after).alias("next_state"),
        F.get(F.get(known, F.col("_code")), before).alias("allowed"))


def _composed(df: DataFrame, keys: Sequence[str], order: Sequence[str], step: str, table: np.ndarray | None) -> DataFrame:
    """Add the mapping of all events before each row of its key, and that with its own event.

    ``step`` is a row of ``table`` or, without a table, a mapping itself.
    """
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
    schema = StructType([*df.schema.fields, *(StructField(c, ArrayType(IntegerType())) for c in ("_before", "_after"))])
    # The window leaves each key's rows together and in order.
    return df.withColumn("_first", first).mapInArrow(partial(_compose, step=step, table=table), schema)


def _compose(batches: Iterator[pa.RecordBatch], step: str, table: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if table is None:
            maps = batch[step].flatten().to_numpy().reshape(batch.num_rows, -1)
        else:
            maps = table[batch[step].to_numpy()]
        first = batch["_first"].to_numpy(zero_copy_only=False)
        after = running_composition(maps, first, last)
        same = np.arange(maps.shape[1])
        before = np.concatenate([[same if last is None else last], after[:-1]])
        before[first] = same
        last = after[-1]
        ends = np.arange(len(maps) + 1, dtype=np.int32) * maps.shape[1]
        yield pa.RecordBatch.from_arrays(
            [*batch.drop_columns(["_first"]).columns,
             *(pa.ListArray.from_arrays(ends, pa.array(m.ravel(), pa.int32())) for m in (before, after))],
            [*(n for n in batch.schema.names if n != "_first"), "_before", "_after"])


def running_composition(maps: np.ndarray, first: np.ndarray, last: np.ndarray | None = None) -> np.ndarray:
    """Each row of ``maps`` after all earlier ones since ``first`` was true.

    ``last`` stands for what came before the first row.  Spans double in each round.
    """
    places = np.arange(len(maps))
    begin = np.maximum.accumulate(np.where(first, places, -1))
    maps = maps.copy()
    if last is not None and not first[0]:
        maps[0] = maps[0][last]
    begin = np.maximum(begin, 0)
    span = 1
    while (rows := np.flatnonzero(places - span >= begin)).size:
        maps[rows] = np.take_along_axis(maps[rows], maps[rows - span], 1)
        span *= 2
    return maps

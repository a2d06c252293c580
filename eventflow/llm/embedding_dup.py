"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors are projected onto many random lines and sorted along each.  Around every
query a window collects the vectors that collide with it; pairs that collide on
enough lines are compared exactly.  For two unit vectors at a given distance the
difference on every line is an independent normal draw, so the count that all but a
``MISSED`` share of true pairs reach is known beforehand.

Work is dealt out by cells.  A cell holds the vectors of one label that agree on a few
coarse projections; several independent tables of cells make sure that near pairs
meet, and a pair counts where it meets first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.components import components
from eventflow.llm.scratch import Scratch

#: Lines to project onto, and half a window in typical differences of a pair at the limit.
LINES, REACH = 48, 1.5
#: Share of true pairs that may fail to reach the count, and to meet in a cell.
MISSED = 1e-7
#: Vectors compared with each other in one task.
BLOCK = 4096
#: Width of a coarse cell, in standard deviations of a projection.
CELL = 2.0


def required_collisions(lines: int = LINES, reach: float = REACH, missed: float = MISSED) -> int:
    """The largest count that a pair at the limit misses with a chance below ``missed``."""
    hit = math.erf(reach / math.sqrt(2))
    below, count = 0.0, 0
    while True:
        below += math.comb(lines, count) * hit ** count * (1 - hit) ** (lines - count)
        if below > missed:
            return count
        count += 1


def linked_vectors(vectors: DataFrame, min_cosine: float = 0.98, block: int = BLOCK) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable) and ``kept`` (is that one).

    Vectors without label, and those that are null, empty, zero or have a null or
    non-finite component, link with nothing; so do vectors of different lengths.
    Equal vectors are compared once and counted each.  Rows without ``vec_id`` link
    with nothing and are kept, with a null component.
    """
    scratch = Scratch(vectors.sparkSession, "embedding-links")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull()
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    classes = scratch.save(
        rows.where(usable).groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "classes")

    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    lines, tables = cell_tables(largest / (4 * block), min_cosine)
    found = scratch.save(
        _dealt(classes, lines, tables, block)
        .groupBy("label", "width", "table", "cell", "part", "other")
        .applyInPandas(partial(_compared, min_cosine=min_cosine), "id long, links long, root long"), "found")

    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), scratch)
    by_class = (classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                .join(groups, F.col("id") == F.col("node"), "left")
                .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "vec_id")
    return (rows.withColumn("label", F.when(usable, F.col("label"))).join(by_class, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings`` of equal label, at a cosine of 0.98 or more."""
    return linked_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))


def cell_tables(crowding: float, min_cosine: float) -> tuple[int, int]:
    """Coarse lines per cell, and tables of cells, for labels ``crowding`` times too large.

    Two random vectors agree on a coarse line with a chance of 0.45.  The number of
    tables follows from how often a pair at the limit agrees on all lines of one.
    """
    lines = max(0, math.ceil(math.log(max(crowding, 1)) / -math.log(0.45)))
    apart = math.sqrt(2 - 2 * min_cosine)
    together = (1 - apart * math.sqrt(2 / math.pi) / CELL) ** lines
    return lines, 1 if together == 1 else math.ceil(math.log(MISSED) / math.log(1 - together))


def _dealt(classes: DataFrame, lines: int, tables: int, block: int) -> DataFrame:
    """Every vector once per table and per pair of blocks of its cell that it belongs to."""
    keyed = classes.mapInPandas(
        partial(_with_cells, lines=lines, tables=tables),
        "label long, embedding array<double>, id long, copies long, width int, cells array<long>")
    dealt = keyed.select("*", F.posexplode("cells").alias("table", "cell"))
    cell = ["label", "width", "table", "cell"]
    parts = (dealt.groupBy(*cell).agg(F.count("*").alias("members")).where("members > 1")
             .withColumn("parts", F.ceil(F.col("members") / block)).drop("members"))
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    return (dealt.join(parts, cell).withColumn("own", own)
            .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("part", F.least("own", "partner")).withColumn("other", F.greatest("own", "partner")))


def _with_cells(frames: Iterator[pd.DataFrame], lines: int, tables: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        frame["width"] = frame["embedding"].map(len).astype("int32")
        for width, part in frame.groupby("width"):
            rng = np.random.default_rng([1, width])
            onto = rng.standard_normal((width, tables * lines))
            shift = rng.uniform(0, CELL, tables * lines)
            at = np.floor((_unit(part["embedding"]) @ onto + shift) / CELL).astype(np.int64)
            mix = rng.integers(1, 1 << 62, lines) * 2 + 1
            cells = (at.reshape(len(part), tables, lines) * mix).sum(2)
            yield part.assign(cells=list(cells))


def _unit(embeddings: pd.Series) -> np.ndarray:
    vectors = np.stack(embeddings.to_numpy())
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compared(group: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links of each vector within one pair of blocks, and the smallest id it is joined to there."""
    group = group.sort_values("id", ignore_index=True)
    part, other, table = group.loc[0, ["part", "other", "table"]]
    queries, rest = (np.flatnonzero(group["own"] == block) for block in (part, other))
    vectors, ids, copies = _unit(group["embedding"]), group["id"].to_numpy(), group["copies"].to_numpy()
    cells = np.stack(group["cells"].to_numpy())[:, :table]
    links, root = np.zeros(len(group), np.int64), np.arange(len(group))

    rng = np.random.default_rng([2, vectors.shape[1]])
    onto = vectors @ rng.standard_normal((vectors.shape[1], LINES))
    order = np.argsort(onto[rest], axis=0).T
    reach = REACH * math.sqrt(2 - 2 * min_cosine)
    bounds = [(np.searchsorted(line[o], asked - reach), np.searchsorted(line[o], asked + reach))
              for line, o, asked in zip(onto[rest].T, order, onto[queries].T)]
    enough = required_collisions()
    for k, query in enumerate(queries):
        hits = np.concatenate([o[low[k]:high[k]] for o, (low, high) in zip(order, bounds)])
        near = rest[np.bincount(hits, minlength=len(rest)) >= enough]
        if part == other:
            near = near[near > query]
        near = near[vectors[near] @ vectors[query] >= min_cosine]
        near = near[~(cells[near] == cells[query]).any(1)]
        if near.size:
            links[query] += copies[near].sum()
            links[near] += copies[query]
            joined = np.unique(root[np.append(near, query)])
            if joined.size > 1:
                root[np.isin(root, joined)] = joined[0]
    linked = links > 0
    return pd.DataFrame({"id": ids[linked], "links": links[linked], "root": ids[root[linked]]})

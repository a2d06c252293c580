"""Near-duplicate documents by bottom-k sketches from one hash function.

Every distinct shingle set keeps its smallest hashes.  Inverted lists over runs
of retained values bring overlapping sets together, the sketch of the union
estimates their similarity, and full sets confirm every link.  A passage common to many
texts brings none of them together as long as it is the smaller part of each.

Groups stay cheap whatever their size.  Equal sets are one class from the start.
Members of a list that resemble its pivot form a cluster, whose sets are compared
within tasks; only similar pairs across clusters are written out.  A cluster too large
for one task is cut into blocks with some leaders in all of them, which as a rule
joins its members already; only those still apart meet the whole cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.components import components
from eventflow.llm.scratch import Scratch
from eventflow.llm.shingles import WordHashes, shingle_set

#: Hashes kept of each set.
RETAINED = 64
#: Consecutive retained values that form the key of an inverted list.  At a
#: similarity of 0.8 two sketches share no such run, or none with a rarer value, with a
#: chance of about 1e-6.
RUN = 4
#: Estimates this far below the asked similarity (five standard deviations of
#: RETAINED draws) still go on to the exact comparison.
MARGIN_PCT = 25

#: Members this similar to their list's pivot, by estimate, share its cluster.  Copies with
#: many edits then still meet within a task.
CLUSTERED_PCT = 30
#: Sets compared with each other in one task.
BLOCK = 2048
#: Members of a larger cluster that join every one of its blocks, about so many.
LEADERS = 64
#: Members that may meet all others of their list, so that pairs grow with the list and not its square.
FEW = 16

_SKETCH = "id long, n_shingles long, set_key binary, sketch array<long>, bits array<long>"


def near_duplicates(docs: DataFrame, width: int = 5, similarity_pct: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are similar.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Two documents are
    linked when 100 * intersection >= ``similarity_pct`` * union.  Returns one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    ``doc_id`` reachable over links) and ``kept`` (``doc_id = component_id``).

    A text with fewer words than ``width`` is one shingle.  Null and wordless
    texts have no shingles and link with nothing.  A row without ``doc_id``
    links with nothing and is kept, with a null component.  Rows that repeat a
    ``doc_id`` are one document.  An empty table gives an empty result.
    ``similarity_pct`` must be 80 or more: the lists are laid out for it.
    """
    if similarity_pct < 80:
        raise ValueError("similarity_pct must be at least 80")
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    sketches = scratch.save(
        texts.mapInArrow(partial(_sketches, width=width), _SKETCH), "sketches")
    classes = (sketches.where("id is not null and n_shingles > 0").groupBy("set_key")
               .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"),
                    F.first("sketch").alias("sketch"), F.first("bits").alias("bits")))
    classes = scratch.save(classes, "classes")
    lists = scratch.save(_shared_lists(classes), "lists")
    sets = scratch.save(
        texts.join(lists.select("id").distinct(), "id")
        .mapInArrow(partial(_sets, width=width), "id long, shingles array<long>"), "sets")

    likely = partial(_likely, sketches=classes.select("id", "sketch"))
    clusters = components(likely(_pivot_pairs(lists), CLUSTERED_PCT), scratch, "clusters")
    blocks = scratch.save(_blocks(clusters), "blocks")
    inside = scratch.save(_compared(_own_block(blocks), sets, similarity_pct), "inside")
    unjoined = _still_apart(blocks, components(inside, scratch, "joined"))
    inside = inside.union(scratch.save(_compared(unjoined, sets, similarity_pct), "rest"))
    apart = scratch.save(_lists_apart(lists, clusters, classes, scratch), "apart")
    across = scratch.save(
        _confirmed(likely(_pairs_apart(apart, classes, similarity_pct), similarity_pct - MARGIN_PCT),
                   sets, similarity_pct), "across")
    groups = components(inside.union(across), scratch)

    by_set = (classes.join(groups, classes.id == groups.node, "left")
              .select("set_key", F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "id")
    return (sketches.drop("sketch", "bits").join(by_set, "set_key", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.when(F.col("id").isNotNull(), component).alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def one_of_each(docs: DataFrame, width: int = 5, similarity_pct: int = 80) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with their columns as they are."""
    kept = (near_duplicates(docs, width, similarity_pct).where("kept")
            .select(F.col("doc_id").alias("kept_id")).distinct())
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def near_duplicate_word_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` over two-word shingles, at 0.8 or more."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), width=2)


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    seen = WordHashes()
    for batch in batches:
        sizes, keys, sketches, bits = [], [], [], []
        for text in batch["text"]:
            full = shingle_set(text.as_py(), width, seen)
            low = full[:RETAINED]
            sizes.append(len(full))
            keys.append(xxhash.xxh3_128_digest(full.tobytes()))
            sketches.append(low)
            marks = np.zeros(256, np.uint8)
            marks[low & 255] = 1
            bits.append(np.packbits(marks).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(sketches, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
            ["id", "n_shingles", "set_key", "sketch", "bits"])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    seen = WordHashes()
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            sets = [shingle_set(text.as_py(), width, seen) for text in part["text"]]
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


#: Where the runs of a sketch start, and the values of the run that starts at ``i``.
_STARTS = f"sequence(0, if(n <= {RETAINED}, size(sketch) - 1, size(sketch) - {RUN}))"
_VALUES = [f"sketch[(i + {k}) % size(sketch)]" for k in range(RUN)]


def _shared_lists(classes: DataFrame) -> DataFrame:
    """``(run, id, pivot)``: inverted lists that hold more than one class.

    A sketch that holds its whole set is read as a ring, where one value in five
    may differ and a run of four is still shared.
    """
    rows = classes.select("id", F.expr(f"explode(transform({_STARTS}, i -> xxhash64({', '.join(_VALUES)})))")
                          .alias("run"))
    shared = (rows.groupBy("run").agg(F.min("id").alias("pivot"), F.max("id").alias("last"))
              .where("pivot < last").drop("last"))
    return rows.join(shared, "run")


def _pivot_pairs(lists: DataFrame) -> DataFrame:
    return (lists.where("id <> pivot")
            .select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct())


def _likely(pairs: DataFrame, least_pct: int, sketches: DataFrame) -> DataFrame:
    """The ``pairs(a, b)`` whose similarity, by the sketch of their union, is at least ``least_pct``."""
    retained = f"slice(array_sort(array_union(a.sketch, b.sketch)), 1, {RETAINED})"
    return (_with_both(pairs, sketches).withColumn("retained", F.expr(retained)).where(
        "100 * size(array_intersect(array_intersect(retained, a.sketch), b.sketch))"
        f" >= {least_pct} * size(retained)")
        .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))


def _blocks(clusters: DataFrame) -> DataFrame:
    """``(component, node, parts, own)``: the block of every member, and how many its cluster has."""
    sizes = clusters.groupBy("component").agg(F.count("*").alias("members"))
    return (clusters.join(sizes, "component").withColumn("parts", F.ceil(F.col("members") / BLOCK))
            .select("component", "node", "members", "parts", F.pmod(F.xxhash64("node"), F.col("parts")).alias("own")))


def _own_block(blocks: DataFrame) -> DataFrame:
    """Every member in its own block, leaders in all blocks of the cluster."""
    leads = F.pmod(F.xxhash64("node", F.lit("leader")), F.ceil(F.col("members") / LEADERS)) == 0
    part = F.when(leads, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("own"))
    return blocks.select("component", F.explode(part).alias("part"), F.lit(0).cast("long").alias("other"),
                         F.lit(True).alias("asks"), "node")


def _still_apart(blocks: DataFrame, joined: DataFrame) -> DataFrame:
    """Comparisons left in clusters of several blocks.

    Members outside the largest joined group of their cluster ask all its members.
    Two members of that group need no comparison: they are connected already.
    """
    joined = joined.select("node", F.col("component").alias("joined"))
    members = (blocks.where("parts > 1").join(joined, "node", "left")
               .withColumn("joined", F.coalesce("joined", "node")))
    main = (members.groupBy("component", "members", "joined").agg(F.count("*").alias("size"))
            .groupBy("component", "members").agg(F.max(F.struct("size", "joined")).alias("main"))
            .where("main.size < members")
            .select("component", F.col("main.joined").alias("main"),
                    F.ceil((F.col("members") - F.col("main.size")) / BLOCK).alias("ask_parts")))
    members = members.join(main, "component")
    asking = members.where("joined <> main").select(
        "component", F.pmod(F.xxhash64("node"), F.col("ask_parts")).alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"), F.lit(True).alias("asks"), "node")
    return asking.union(members.select(
        "component", F.explode(F.sequence(F.lit(0), F.col("ask_parts") - 1)).alias("part"),
        F.col("own").alias("other"), F.lit(False).alias("asks"), "node"))


def _compared(members: DataFrame, sets: DataFrame, similarity_pct: int) -> DataFrame:
    """Links ``(a, b)`` within each ``(component, part, other)`` of ``members``."""
    return (members.join(sets, F.col("node") == F.col("id")).drop("node")
            .groupBy("component", "part", "other")
            .applyInPandas(partial(_linked, similarity_pct=similarity_pct), "a long, b long"))


def _linked(group: pd.DataFrame, similarity_pct: int) -> pd.DataFrame:
    """Links of the asking members, as one link from each member to the smallest it is joined to.

    An index from shingles to members gives the intersections of one set with all
    others at once, so no pair is written out.
    """
    group = group.sort_values(["id", "asks"]).drop_duplicates("id", keep="last", ignore_index=True)
    ids, sets = group["id"].to_numpy(), group["shingles"].to_numpy()
    sizes = np.array([len(s) for s in sets])
    shingles, members = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, members = shingles[order], members[order]
    root = np.arange(len(sets))
    for k in np.flatnonzero(group["asks"]):
        bounds = zip(np.searchsorted(shingles, sets[k]), np.searchsorted(shingles, sets[k], "right"))
        common = np.bincount(np.concatenate([members[a:b] for a, b in bounds]), minlength=len(sets))
        near = np.flatnonzero(100 * common >= similarity_pct * (sizes + sizes[k] - common))
        joined = np.unique(root[near])
        if joined.size > 1:
            root[np.isin(root, joined)] = joined[0]
    moved = root != np.arange(len(sets))
    return pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})


def _telling_runs(classes: DataFrame) -> DataFrame:
    """``(run, id)``: the runs of every class that hold one of its rarer values.

    The half of a sketch that most other classes share tells little: a passage common to
    many texts lies there.  Similar sets agree on which of their common values are rarer,
    so they still share a run; sets that are whole in their sketches always do.  Values
    held by a FEW classes make short lists only and always count as rarer.
    """
    values = classes.select("id", F.explode("sketch").alias("value"))
    spread = values.groupBy("value").agg(F.count("*").alias("holders")).where(F.col("holders") > FEW)
    common = (values.join(spread, "value").groupBy("id")
              .agg(F.sort_array(F.collect_list(F.struct("holders", "value")), asc=False).alias("ranked")))
    usual = F.expr("coalesce(slice(ranked, 1, size(sketch) div 2).value, array())").alias("usual")
    rarer = " or ".join(f"not array_contains(usual, {value})" for value in _VALUES)
    return classes.join(common, "id", "left").select("id", "n", "sketch", usual).select("id", F.expr(
        f"explode(transform(filter({_STARTS}, i -> {rarer}), i -> xxhash64({', '.join(_VALUES)})))").alias("run"))


def _lists_apart(lists: DataFrame, clusters: DataFrame, classes: DataFrame, scratch: Scratch) -> DataFrame:
    """``(run, id, component, outside)``: lists that span several clusters.

    ``outside`` marks members that are not of the list's largest cluster.  A list that is one
    cluster but for a FEW members stays whole; of the others only telling runs are left.
    """
    own = clusters.withColumnRenamed("node", "id")
    rows = lists.join(own, "id", "left").select("run", "id", F.coalesce("component", "id").alias("component"))
    split = (rows.groupBy("run", "component").agg(F.count("*").alias("members"))
             .groupBy("run").agg(F.sum("members").alias("size"), F.max(F.struct("members", "component")).alias("most"))
             .withColumn("others", F.col("size") - F.col("most.members")).where("others > 0"))
    rows = scratch.save(rows.join(split, "run").select(
        "run", "id", "component", (F.col("component") != F.col("most.component")).alias("outside"),
        F.expr(f"others <= {FEW} and 2 * others < size").alias("whole")), "split")
    mixed = rows.where("not whole")
    telling = _telling_runs(classes.join(mixed.select("id").distinct(), "id"))
    return rows.where("whole").union(mixed.join(telling, ["run", "id"], "left_semi")).drop("whole")


def _pairs_apart(apart: DataFrame, classes: DataFrame, similarity_pct: int) -> DataFrame:
    """Pairs of a list in different clusters whose sizes and marks allow the similarity.

    Members of a list's largest cluster meet those outside it, never each other.
    """
    marks = classes.select("id", "n", *[F.col("bits")[k].alias(f"bits{k}") for k in range(4)])
    rows = apart.join(marks, "id")
    a, b = (rows.select("run", *[F.col(c).alias(f"{side}_{c}") for c in rows.columns if c != "run"])
            for side in "ab")
    common = "+".join(f"bit_count(a_bits{k} & b_bits{k})" for k in range(4))
    return (a.where("a_outside").join(b, "run")
            .where("a_component <> b_component and (a_id < b_id or not b_outside)")
            .where(f"100 * least(a_n, b_n) >= {similarity_pct} * greatest(a_n, b_n)")
            .where(f"2 * ({common}) >= least(a_n, b_n, {RETAINED})")
            .select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b")).distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity_pct: int) -> DataFrame:
    """The ``pairs(a, b)`` that the full sets confirm."""
    common = "size(array_intersect(a.shingles, b.shingles))"
    return (_with_both(pairs, sets)
            .where(f"100 * {common} >= {similarity_pct} * (size(a.shingles) + size(b.shingles) - {common})")
            .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))


def _with_both(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """``pairs(a, b)`` as ``(a_id, b_id, a, b)`` with the table's row of either side."""
    for side in "ab":
        row = table.select(F.col("id").alias(f"{side}_id"), F.struct(*table.columns).alias(f"{side}_row"))
        pairs = pairs.join(row, F.col(side) == F.col(f"{side}_id")).drop(side)
    return pairs.withColumnsRenamed({"a_row": "a", "b_row": "b"})

"""How much the vocabulary of each source differs from that of the others in its language.

Terms are counted by 64-bit digests, so shuffles carry numbers instead of text.  The
smallest and the greatest term of each digest show whether it stands for several; those few
are split by the term itself.  Text is joined back only for the terms that are reported.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.scratch import Scratch

#: A term is a run of ASCII letters and characters beyond ASCII, with A-Z in lower case.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
#: Shares are whole numbers out of this many parts.
UNIT = 1000**3
#: Terms of rows that a task gathers before it sums them up by source.
HELD = 3_000_000
#: Cells of the table of terms by sources that a task works on at once.
CELLS = 4_000_000

_PARTLY = "lang_id int, source_id int, digest long, n long, n_docs long, first boolean, term string"


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200, digest_bits: int = 64) -> DataFrame:
    """Compare term frequencies between the sources of each language.

    Reads ``text``, ``lang`` and ``source`` of ``docs``, null as ''; other columns are
    ignored and repeated rows count again.  A language keeps the V terms found in at least
    ``min_docs`` of its rows.  A term's share is ``1 + floor(UNIT * (n + 1) / (N + V))``, n
    being its occurrences and N those of all kept terms; the divergence of share p from
    share q is ``floor((p - q)**2 / q)``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part ``pair``
    has every other source of the language with the divergence from it, summed over all kept
    terms.  Part ``term`` has the ``top`` terms that are more frequent in the source than in
    its language, with their divergence from it.  Ranks go by value, greatest first, then by
    item.  A language with a single source has no pairs; an empty table gives no rows.

    The list of sources goes to the driver and to every task, and a task holds 8 bytes for
    each pair of sources of a language; the result has a row for each.  ``digest_bits`` is for tests, which need colliding digests.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "divergence")
    text = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    pairs = [tuple(row) for row in text.select("lang", "source").distinct().orderBy("lang", "source").collect()]
    lang_ids = {lang: k for k, lang in enumerate(dict(pairs))}
    ids = {pair: (lang_ids[pair[0]], k) for k, pair in enumerate(pairs)}
    sources = spark.createDataFrame([(*ids[pair], *pair) for pair in pairs],
                                    "lang_id int, source_id int, lang string, source string")

    partly = scratch.save(text.mapInArrow(
        partial(_counted, ids=spark.sparkContext.broadcast(ids), digest_bits=digest_bits), _PARTLY), "partly")
    spelled = scratch.save(partly.where("first").groupBy("digest").agg(
        F.min("term").alias("term"), F.max("term").alias("last")), "spelled")
    several = scratch.save(spelled.where("term < last").select("digest", F.lit(True).alias("several")), "several")
    if several.isEmpty():
        keyed = partly.withColumn("split", F.lit(None).cast("string"))
    else:
        keyed = partly.join(several, "digest", "left").withColumn("split", F.when(F.col("several"), F.col("term")))

    # Dealt out by digest once, for both sums.
    by_source = (keyed.select("lang_id", "source_id", "digest", "split", "n", "n_docs").repartition("digest")
                 .groupBy("lang_id", "source_id", "digest", "split")
                 .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))
    terms = (by_source.groupBy("lang_id", "digest", "split")
             .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"),
                  F.collect_list(F.struct("source_id", "n")).alias("sources"))
             .where(F.col("n_docs") >= min_docs).drop("n_docs"))
    terms = scratch.save(terms, "terms")

    kept = terms.groupBy("lang_id").agg(F.count("*").alias("kept"), F.sum("n").alias("lang_total"))
    totals = terms.select(F.inline("sources")).groupBy("source_id").agg(F.sum("n").alias("total"))
    groups = scratch.save(sources.join(totals, "source_id", "left").join(kept, "lang_id", "left")
                          .fillna(0, ["total", "kept", "lang_total"]), "groups")
    return _pairs(terms, groups).unionByName(_top_terms(terms, groups, spelled, top, scratch))


class _TermIds(dict):
    """Numbers for terms, in the order in which they are asked for."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


def _counted(batches: Iterator[pa.RecordBatch], ids, digest_bits: int) -> Iterator[pa.RecordBatch]:
    """Occurrences and rows of each term by source, summed up within the task."""
    terms, found, times, owners, held = _TermIds(), [], [], [], 0
    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            words = TERM.findall(text.encode().lower())
            here, n = np.unique(np.fromiter(map(terms.__getitem__, words), np.int64, len(words)), return_counts=True)
            found.append(here)
            times.append(n)
            owners.append(ids.value[lang, source])
            held += len(here)
            if held >= HELD:
                yield _summed(terms, found, times, owners, digest_bits)
                terms, found, times, owners, held = _TermIds(), [], [], [], 0
    if held:
        yield _summed(terms, found, times, owners, digest_bits)


def _summed(terms: _TermIds, found: list, times: list, owners: list, digest_bits: int) -> pa.RecordBatch:
    langs, sources = np.array(owners, np.int64).T
    of_source = dict(zip(sources.tolist(), langs.tolist()))
    keys = np.repeat(sources, [len(x) for x in found]) * len(terms) + np.concatenate(found)
    keys, place, n_docs = np.unique(keys, return_inverse=True, return_counts=True)
    # Whole numbers below 2**53 stay exact as weights.
    n = np.bincount(place, np.concatenate(times)).astype(np.int64)
    source, term = np.divmod(keys, len(terms))
    first = np.zeros(len(keys), bool)
    first[np.unique(term, return_index=True)[1]] = True
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))
    digests = (digests >> np.uint64(64 - digest_bits)).view(np.int64)
    lang = np.array([of_source.get(k, 0) for k in range(max(of_source) + 1)])[source]
    spelled = pa.array(list(terms), pa.binary()).cast(pa.string()).take(pa.array(term))
    return pa.RecordBatch.from_arrays(
        [pa.array(lang, pa.int32()), pa.array(source, pa.int32()), pa.array(digests[term]), pa.array(n),
         pa.array(n_docs.astype(np.int64)), pa.array(first), spelled],
        ["lang_id", "source_id", "digest", "n", "n_docs", "first", "term"])


def _share(n, total, kept):
    """A term's share in parts of ``UNIT``, for columns and arrays alike.

    Divides in three steps of a thousand, so nothing outgrows 64 bits.
    """
    divide = partial(F.call_function, "div") if isinstance(n, Column) else np.floor_divide
    whole = total + kept
    share, rest = divide(n + 1, whole), (n + 1) % whole
    for _ in range(3):
        share, rest = share * 1000 + divide(rest * 1000, whole), rest * 1000 % whole
    return share + 1


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed divergence of every two sources of a language."""
    of_lang = defaultdict(list)
    for row in groups.orderBy("source_id").collect():
        of_lang[row["lang_id"]].append((row["source_id"], row["total"], row["kept"]))
    known = groups.sparkSession.sparkContext.broadcast({k: np.array(rows).T for k, rows in of_lang.items()})
    values = (terms.select("lang_id", "sources")
              .mapInArrow(partial(_compared, known=known), "source_id int, item_id int, value long")
              .groupBy("source_id", "item_id").agg(F.sum("value").alias("value")))
    others = groups.select("lang_id", F.col("source_id").alias("item_id"), F.col("source").alias("item"))
    every = groups.select("lang_id", "source_id", "lang", "source").join(others, "lang_id").where("source <> item")
    return _ranked(every.join(values, ["source_id", "item_id"], "left").fillna(0, ["value"]), "pair")


def _compared(batches: Iterator[pa.RecordBatch], known) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        langs = batch["lang_id"].to_numpy()
        for lang in np.unique(langs).tolist():
            ids, total, kept = known.value[lang]
            asked = sums.setdefault(lang, np.zeros((len(ids), len(ids)), np.int64))
            rows, step = np.flatnonzero(langs == lang), max(1, CELLS // len(ids))
            for start in range(0, len(rows), step):
                part = batch["sources"].take(pa.array(rows[start:start + step]))
                found = part.flatten()
                counts = np.zeros((len(part), len(ids)), np.int64)
                at = np.repeat(np.arange(len(part)), part.value_lengths())
                counts[at, np.searchsorted(ids, found.field("source_id"))] = found.field("n")
                shares = _share(counts, total, kept)
                for k in range(len(ids)):
                    apart = shares[:, k:k + 1] - shares
                    asked[k] += (apart * apart // shares).sum(0)
    for lang, asked in sums.items():
        ids = known.value[lang][0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, len(ids)), pa.int32()), pa.array(np.tile(ids, len(ids)), pa.int32()),
             pa.array(asked.ravel())], ["source_id", "item_id", "value"])


def _top_terms(terms: DataFrame, groups: DataFrame, spelled: DataFrame, top: int, scratch: Scratch) -> DataFrame:
    """The terms that stand out most in each source; only these get their text back."""
    rows = terms.select("digest", "split", F.col("n").alias("lang_n"), F.inline("sources")).join(groups, "source_id")
    p = _share(F.col("n"), F.col("total"), F.col("kept"))
    q = _share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    rows = (rows.select("source_id", "lang", "source", "digest", "split", p.alias("p"), q.alias("q")).where("p > q")
            .withColumn("value", F.expr("(p - q) * (p - q) div q")))
    by_value = Window.partitionBy("source_id").orderBy(F.desc("value"))
    # Terms that tie with the last one stay until their text decides.
    best = scratch.save(rows.withColumn("place", F.rank().over(by_value)).where(F.col("place") <= top)
                        .drop("place", "p", "q"), "best")
    named = best.join(spelled.select("digest", "term"), "digest").withColumn("item", F.coalesce("split", "term"))
    return _ranked(named, "term").where(F.col("rank") <= top)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("source_id").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                       F.row_number().over(order).alias("rank"))


def document_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Divergence between the sources of all ``documents``, and the terms behind it."""
    return source_divergence(spark.read.parquet(f"{base_dir}/documents.parquet"))

"""Remove passages that occur more than once, found with suffix arrays.

A window of ``length`` bytes is dealt out by the smallest hash among the short strings in
it, so equal windows of different documents meet.  Consecutive windows with the same
smallest hash form a segment.  Equal segments are repeated as a whole; the different
segments of one hash go into a shard, whose suffix array and common prefixes show
which windows occur again.  Segments whose hash occurs once hold no repeat and are
never moved.  A hash with more text than a shard holds, as at the edges of a passage that
very many documents share, has its windows dealt out one by one instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.scratch import Scratch
from eventflow.llm.suffix_array import common_prefixes, suffix_array

#: Bytes of the short strings whose hashes deal out windows; a power of two.
GRAM = 32
#: Bytes of text that one suffix array is meant to hold.
SHARD_BYTES = 2_000_000
#: Different repeated windows up to which every executor gets them all.
BROADCAST_WINDOWS = 1_000_000

_TEXT_KEY = "text_key long, n_bytes int"


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """``text_key``, ``n_bytes``, ``spans``: bytes to remove of every text that has any.

    A byte is repeated if it lies in a string of ``length`` bytes that also starts
    anywhere else in ``docs(doc_id, text)``, overlaps and the same document included.
    ``spans`` holds the start and end of each maximal run.  Equal texts share a row.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    texts = _keyed(docs)
    segments = scratch.save(
        texts.mapInArrow(partial(_segments, length=length),
                         f"{_TEXT_KEY}, owner long, start int, size int, hash long, content long, twice boolean"),
        "segments")

    # One member stands for all equal segments.
    classes = segments.groupBy("hash", "content", "size").agg(
        F.count("*").alias("members"), F.max("twice").alias("twice"),
        F.min(F.struct("text_key", "n_bytes", "owner", "start")).alias("first"))
    classes = scratch.save(classes, "classes")
    several = (classes.groupBy("hash").agg(F.count("*").alias("contents"), F.max("twice").alias("twice"))
               .where("contents > 1 or twice").select("hash"))
    wanted = scratch.save(classes.join(several, "hash").select("first.*", "size", "hash", "content"), "wanted")
    # Nearly all classes have one member; they are not needed while the texts move.
    equal = scratch.save(classes.where("members > 1").select("hash", "content", "size"), "equal")
    scratch.drop("classes")
    loads = wanted.groupBy("hash").agg(F.sum("size").alias("load"))
    crowded = F.col("load") > SHARD_BYTES
    load, n_crowded = loads.agg(F.sum(F.when(~crowded, F.col("load"))), F.count_if(crowded)).first()
    shards = int((load or 0) // SHARD_BYTES) + 1
    asked = wanted.groupBy("text_key", "n_bytes", "owner").agg(
        F.collect_list(F.struct("start", "size", "hash", "content")).alias("segments"))
    pieces = (texts.join(asked, ["text_key", "n_bytes", "owner"])
              .mapInArrow(_cut_out, "hash long, content long, size int, bytes binary"))
    dealt = None
    if n_crowded:
        pieces = scratch.save(pieces, "pieces")
        hashes = scratch.save(loads.where(crowded).select("hash"), "crowded")
        dealt = _repeats_by_window(pieces.join(hashes, "hash", "left_semi"), length, scratch)
        pieces = pieces.join(hashes, "hash", "left_anti")
    partly = (pieces.groupBy(F.pmod("hash", F.lit(shards)))
              .applyInPandas(partial(_repeats_in_shard, length=length),
                             "hash long, content long, size int, spans array<struct<start:int,end:int>>"))
    if dealt is not None:
        partly = partly.union(dealt)
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("size").alias("end")))
    repeated = partly.union(equal.select("*", whole))
    return (segments.join(repeated, ["hash", "content", "size"])
            .select("text_key", "n_bytes", F.explode("spans").alias("span"), "start")
            .select("text_key", "n_bytes", F.struct(
                (F.col("start") + F.col("span.start")).alias("start"),
                (F.col("start") + F.col("span.end")).alias("end")).alias("span"))
            .groupBy("text_key", "n_bytes").agg(F.sort_array(F.collect_set("span")).alias("spans")))


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Rows of ``docs(doc_id, text)`` with what is left of each text.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the remaining bytes; a cut may fall inside a character).  All
    occurrences of a repeated passage go, the first included.  A null text is empty,
    null ids and repeated rows count like any other row, so a row given twice is a
    repeat if it has ``length`` bytes.  An empty table gives an empty result.
    """
    spans = repeated_spans(docs, length)
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return (_keyed(docs, "doc_id").join(spans, ["text_key", "n_bytes"], "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(_remaining, f"doc_id {doc_id}, n_bytes long, n_removed long, n_spans long, kept binary"))


def cleaned(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with the repeated passages taken out of ``text``, all other columns as they are.

    Where a cut falls inside a character, the rest of that character goes too.
    """
    spans = repeated_spans(docs, length).toDF("_text_key", "_n_bytes", "_spans")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    keyed = docs.withColumns({"_text_key": F.xxhash64(text), "_n_bytes": F.octet_length(text)})
    return (keyed.join(spans, ["_text_key", "_n_bytes"], "left").select(*docs.columns, "_spans")
            .mapInArrow(_with_cleaned_text, docs.schema))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of all ``documents`` without 400-byte repeats.

    ``kept_sha256`` is the digest of the remaining bytes; in ``text`` a character that a
    cut has split shows as U+FFFD.
    """
    kept = without_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def _keyed(docs: DataFrame, *more: str) -> DataFrame:
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select(*more, F.xxhash64(text).alias("text_key"), F.octet_length(text).alias("n_bytes"),
                       F.xxhash64("doc_id").alias("owner"), text.alias("text"))


def smallest_hashes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all GRAM-byte strings, and the smallest one in every window of ``length`` bytes."""
    hashes, step, factor = text.astype(np.uint64), 1, 0xD6E8FEB86659FD93
    while step < GRAM:
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        factor, step = factor * factor % (1 << 64), 2 * step
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(31)
    strings, width, step = hashes, length - GRAM + 1, 1
    while 2 * step <= width:
        hashes, step = np.minimum(hashes[:-step], hashes[step:]), 2 * step
    rest = width - step
    return strings, np.minimum(hashes[:len(hashes) - rest], hashes[rest:])


def _segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        for row, value in enumerate(batch["text"]):
            text = value.as_py()
            if len(text) < length:
                continue
            strings, hashes = smallest_hashes(np.frombuffer(text, np.uint8), length)
            starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            sizes = np.diff(starts, append=len(hashes)) + length - 1
            spans = list(zip(starts.tolist(), sizes.tolist()))
            contents = np.array([xxhash.xxh3_64_intdigest(text[a:a + n]) for a, n in spans], np.uint64)
            # Only where the smallest hash comes twice can a segment repeat itself.
            twice = [np.count_nonzero(strings[a:a + n - GRAM + 1] == hashes[a]) > 1 for a, n in spans]
            rows += [row] * len(starts)
            found.append(np.stack([starts, sizes, hashes[starts].view(np.int64), contents.view(np.int64), twice]))
        columns = np.concatenate(found, 1) if found else np.empty((5, 0), np.int64)
        rows = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*(batch[name].take(rows) for name in ("text_key", "n_bytes", "owner")),
             pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()), pa.array(columns[2]), pa.array(columns[3]),
             pa.array(columns[4].astype(bool))],
            ["text_key", "n_bytes", "owner", "start", "size", "hash", "content", "twice"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, asked in zip(batch["text"], batch["segments"]):
            text, asked = text.as_py(), asked.as_py()
            yield pa.RecordBatch.from_pylist(
                [{"hash": s["hash"], "content": s["content"], "size": s["size"],
                  "bytes": text[s["start"]:s["start"] + s["size"]]} for s in asked],
                pa.schema([("hash", pa.int64()), ("content", pa.int64()), ("size", pa.int32()), ("bytes", pa.binary())]))


def _repeats_by_window(pieces: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """What ``_repeats_in_shard`` finds, for any number of segments of one hash.

    Equal windows meet by a 128-bit digest and are counted where they are before they move.
    """
    windows = pieces.select("hash", "content", "size", "bytes").mapInArrow(
        partial(_windows, length=length), "hash long, content long, size int, at int, high long, low long")
    again = scratch.save(windows.groupBy("high", "low").count().where("count > 1").select("high", "low"), "again")
    if again.count() <= BROADCAST_WINDOWS:
        again = F.broadcast(again)
    # Windows at most ``length`` apart leave no byte between them.
    return (windows.join(again, ["high", "low"]).groupBy("hash", "content", "size")
            .agg(F.sort_array(F.collect_list("at")).alias("at"))
            .select("hash", "content", "size", F.expr(f"""
                zip_with(filter(at, (x, i) -> i = 0 or x - get(at, i - 1) > {length}),
                         filter(at, (x, i) -> i = size(at) - 1 or get(at, i + 1) - x > {length}),
                         (a, b) -> struct(a as start, b + {length} as end))""").alias("spans")))


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Digest of every window of each segment."""
    for batch in batches:
        for row, value in enumerate(batch["bytes"]):
            text = memoryview(value.as_py())
            count = len(text) - length + 1
            digests = np.frombuffer(b"".join(
                [xxhash.xxh3_128_digest(text[k:k + length]) for k in range(count)]), np.int64).reshape(-1, 2)
            segment = batch.slice(row, 1).select(["hash", "content", "size"]).take(pa.array(np.zeros(count, np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*segment.columns, pa.array(np.arange(count, dtype=np.int32)),
                 pa.array(digests[:, 0].copy()), pa.array(digests[:, 1].copy())],
                ["hash", "content", "size", "at", "high", "low"])


def _repeats_in_shard(shard: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans of each segment that windows found elsewhere in the shard cover."""
    shard = shard.drop_duplicates(["hash", "content", "size"], ignore_index=True)
    # Bytes become 2 and up; UTF-8 stays below 254.  Segments end with 1, the text with 0.
    text = np.frombuffer(b"\xff".join(shard["bytes"]) + b"\xff", np.uint8).astype(np.int16) + 2
    text[text == 257] = 1
    text[-1] = 0
    order = suffix_array(text)
    shared = common_prefixes(text, order)
    again = shared >= length
    again[order[:-1]] |= again[order[1:]]
    ends = np.cumsum(shard["size"].to_numpy() + 1) - 1
    starts = np.flatnonzero(again)
    segment = np.searchsorted(ends, starts)
    inside = starts + length <= ends[segment]
    starts, segment = starts[inside], segment[inside]
    first = np.append(True, (np.diff(starts) > length) | (np.diff(segment) > 0))[:len(starts)]
    last = np.append(first[1:], True)[:len(starts)]
    begin = ends[segment] - shard["size"].to_numpy()[segment]
    spans = pd.DataFrame({"segment": segment[first], "start": (starts - begin)[first],
                          "end": (starts - begin)[last] + length})
    spans = spans.groupby("segment")[["start", "end"]].apply(lambda s: s.to_dict("records"))
    return shard.loc[spans.index, ["hash", "content", "size"]].assign(spans=spans)


def _left_over(text: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """The bytes outside the spans, which are sorted by start, and the number of runs they form."""
    at, parts, runs = 0, [], 0
    for span in spans or ():
        if span["start"] > at or not runs:
            parts.append(text[at:span["start"]])
            runs += 1
        at = max(at, span["end"])
    return b"".join(parts) + text[at:], runs


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, runs, kept = [], [], [], []
        for value, spans in zip(batch["text"], batch["spans"]):
            text = value.as_py()
            left, count = _left_over(text, spans.as_py())
            kept.append(left)
            sizes.append(len(text))
            removed.append(len(text) - len(left))
            runs.append(count)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _with_cleaned_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py() if not spans.is_valid
                 else _left_over(text.as_py().encode(), spans.as_py())[0].decode(errors="ignore")
                 for text, spans in zip(batch["text"], batch["_spans"])]
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["_spans"])

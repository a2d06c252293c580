"""Pack tokenised documents into training sequences by best two fit.

A sequence is filled greedily with the longest documents that still fit.  If room
is left, its smallest document gives way to the two unpacked ones that fill the
larger gap best.  Which documents share a length does not matter to this, so the
plan is made over the number of pieces of each length, a table that never exceeds
the sequence length, and pieces then find their places by rank within their length.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.scratch import Scratch

#: Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Words remembered per worker; beyond it the memory starts anew.
REMEMBERED = 400_000
#: Slices of each length's pieces for ranking, so no common length is one task's work.
SLICES = 1024


class _OddSpace(Exception):
    """The text has white space other than single spaces between words."""


class WordIds(dict):
    """Token ids (little-endian, 32 bits) of a word with one space before it.

    No token reaches over the start of a single space between words, so a text's
    ids are those of its words, and words recur.
    """

    def __init__(self, ranks: bytes):
        super().__init__()
        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ids,
                                           special_tokens={END_OF_TEXT: len(ids)})

    def __missing__(self, word: str) -> bytes:
        if not word or word != word.strip():
            raise _OddSpace
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = self._encode(" " + word)
        return value

    def _encode(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return array("I", self._encoding.encode(text, allowed_special="all")).tobytes()
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def of_text(self, text: str) -> bytes:
        first, _, rest = text.partition(" ")
        if first and not first[-1].isspace() and rest:
            try:
                return self._encode(first) + b"".join(map(self.__getitem__, rest.split(" ")))
            except _OddSpace:
                pass
        return self._encode(text)


_word_ids = cache(WordIds)


def token_pieces(docs: DataFrame, ranks_path: str, max_tokens: int = 1024, end_id: int = 2) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``max_tokens``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``ranks_path`` is
    a byte-level vocabulary as ranks.  A document is its ids followed by ``end_id``; a
    null text is empty.  Only documents over ``max_tokens`` are cut, and only their
    first piece is shorter.  Returns ``doc_id``, ``piece``, ``start`` (ids before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit).
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select("doc_id", "text").mapInArrow(
        partial(_cut, ranks=ranks, max_tokens=max_tokens, end=array("I", [end_id]).tobytes()),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def _cut(batches: Iterator[pa.RecordBatch], ranks, max_tokens: int, end: bytes) -> Iterator[pa.RecordBatch]:
    words = _word_ids(ranks.value)
    for batch in batches:
        rows, piece, start, length, ids = [], [], [], [], []
        for row, text in enumerate(batch["text"]):
            document = words.of_text(text.as_py() or "") + end
            n = len(document) // 4
            bounds = [0, *range((n - 1) % max_tokens + 1, n + 1, max_tokens)]
            for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                rows.append(row)
                piece.append(k)
                start.append(a)
                length.append(b - a)
                ids.append(document[4 * a:4 * b])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
             pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
            ["doc_id", "piece", "start", "length", "ids"])


def sequence_patterns(counts: dict[int, int], max_tokens: int) -> Iterator[tuple[int, dict[int, int]]]:
    """Yield ``(number of sequences, pieces of each length in one)`` until all are packed.

    A choice depends only on which lengths are left, so sequences repeat until one
    of their lengths runs short.
    """
    left = np.zeros(max_tokens + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    lengths = np.arange(max_tokens + 1)
    while left.any():
        free, room, taken = left.copy(), max_tokens, []
        while (fits := free[1:room + 1].nonzero()[0]).size:
            longest = int(fits[-1]) + 1
            more = min(int(free[longest]), room // longest)
            taken += [longest] * more
            free[longest] -= more
            room -= more * longest
        if room:
            gap = room + taken[-1]
            a = free[:gap + 1].nonzero()[0]
            nearest = np.maximum.accumulate(np.where(free > 0, lengths, 0))
            b = nearest[gap - a]
            b = np.where((b == a) & (free[a] < 2), nearest[np.maximum(a - 1, 0)], b)
            two = np.where(b > 0, a + b, 0)
            if two.size and two.max() > taken[-1]:
                best = int(two.argmax())
                taken[-1:] = [int(a[best]), int(b[best])]
        pattern = Counter(taken)
        times = min(int(left[length]) // n for length, n in pattern.items())
        for length, n in pattern.items():
            left[length] -= times * n
        yield times, pattern


def packed(pieces: DataFrame, max_tokens: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``.

    ``pieces`` needs ``length`` (1 to ``max_tokens``) and keeps all its columns.
    Sequences have no gaps; repeated rows are packed as often as they occur.  Equal
    lengths are ranked by a hash of the row, so reruns agree up to identical rows.
    An empty table gives an empty result.
    """
    scratch = Scratch(pieces.sparkSession, "packing")
    pieces = scratch.save(pieces, "pieces")
    # Which piece comes first among equals is open; the short columns tell them apart.
    short = [f.name for f in pieces.schema if f.dataType.typeName() in ("long", "integer", "string")]
    rows = pieces.withColumn("_lot", F.xxhash64(*short)).withColumn("_slice", F.pmod("_lot", F.lit(SLICES)))
    slices = rows.groupBy("length", "_slice").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("length", "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}

    places, ranks, sequence = [], Counter(), 0
    for times, pattern in sequence_patterns(counts, max_tokens):
        offset = 0
        for length, n in pattern.items():
            places.append((length, ranks[length], ranks[length] + times * n, n, sequence, offset))
            ranks[length] += times * n
            offset += n * length
        sequence += times
    places = pieces.sparkSession.createDataFrame(
        places, "length long, _from long, _to long, _each long, _sequence long, _offset long")

    within = Window.partitionBy("length", "_slice").orderBy("_lot")
    ranked = (rows.withColumn("_rank", F.row_number().over(within) - 1).join(slices, ["length", "_slice"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    # The places depend on max_tokens, not on the number of documents.
    nth = F.col("_rank") - F.col("_from")
    return (ranked.join(F.broadcast(places), (ranked["length"] == places["length"])
                        & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
            .select(*[ranked[c] for c in pieces.columns],
                    (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + nth % F.col("_each") * ranked["length"]).alias("offset")))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of all ``documents`` in sequences of 1024 tokens, with a checksum of each piece's ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(spark.read.parquet(f"{base_dir}/documents.parquet"), ranks)
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))

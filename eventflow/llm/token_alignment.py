"""Align the tokens of two tokenizers over the same text.

Byte offsets at which tokens of both sides end are cuts.  They are found by divide and
conquer: the shared end nearest the middle of an interval, looked up by bisection, splits
it in two; an interval without one is a group, whose tokens correspond to each other.  How
often tokens correspond over a whole corpus tells which token of the other vocabulary
stands best for each.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.packing import PATTERN
from eventflow.llm.scratch import Scratch

#: Characters of text that are aligned at a time; their ends fit a processor's cache.
BLOCK = 300_000
#: Words remembered per worker; beyond it the memory starts anew.
REMEMBERED = 500_000
#: Links of one group up to which they are written out before they are counted.
SMALL_GROUP = 10_000
#: Pairs at most that every executor gets; the others are looked up by a shuffled join.
FREQUENT_PAIRS = 500_000

_ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "links array<struct<pair:long,times:long>>")


class TokenPair:
    """Ids of a text under a byte-level vocabulary (A) and a sentence-piece model (B).

    B puts a space before the text, so A reads the text with one too.  Neither has tokens
    that reach over the start of a single space, so ids are remembered word by word.
    """

    def __init__(self, ranks: bytes, model: bytes):
        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_sizes = np.zeros(max(ids.values()) + 1, np.int32)
        self.a_sizes[list(ids.values())] = [len(token) for token in ids]
        self._b_bytes = [self._piece(k) for k in range(self._b.get_piece_size())]
        self.b_sizes = np.array([len(t) for t in self._b_bytes], np.int32)
        self._by_word = not any(" " in t.lstrip(b" ").decode(errors="replace") for t in self._b_bytes)
        self._a_words: dict[str, bytes] = {}
        self._b_words: dict[str, bytes] = {}

    def _piece(self, k: int) -> bytes:
        piece = self._b.id_to_piece(k)
        if self._b.is_byte(k):
            return bytes([int(piece[3:-1], 16)])
        return b"" if self._b.is_control(k) or self._b.is_unknown(k) else piece.replace("▁", " ").encode()

    def of_texts(self, texts: list[str | None]) -> list[tuple[bytes, bytes] | None]:
        """Ids of either side as 32-bit integers; None where a side's tokens don't spell the text."""
        words = [text.split(" ") if text and self._by_word else [] for text in texts]
        self._remember(set().union(*words))
        ids: list[tuple[bytes, bytes] | None] = [None] * len(texts)
        whole = []
        for k, row in enumerate(words):
            try:
                if row:
                    ids[k] = b"".join(map(self._a_words.__getitem__, row)), b"".join(map(self._b_words.__getitem__, row))
            except KeyError:
                whole.append(k)
        whole = whole if self._by_word else [k for k, text in enumerate(texts) if text]
        for k, encoded in zip(whole, self._encode([texts[k] for k in whole])):
            ids[k] = encoded
        return ids

    def _remember(self, words: set[str]) -> None:
        """Encode the new ones of ``words``, but for those with white space at an end."""
        if len(self._a_words) > REMEMBERED:
            self._a_words.clear()
            self._b_words.clear()
        new = [word for word in words - self._a_words.keys() if word and word == word.strip()]
        if new and (ids := self._encode([" ".join(new)])[0]):
            ends = np.cumsum(np.fromiter(map(len, map(str.encode, new)), np.int64, len(new)) + 1)
            for known, sizes, side in ((self._a_words, self.a_sizes, ids[0]), (self._b_words, self.b_sizes, ids[1])):
                last = 4 * np.searchsorted(np.cumsum(sizes[np.frombuffer(side, np.int32)]), ends) + 4
                known.update(zip(new, map(side.__getitem__, map(slice, [0, *last[:-1].tolist()], last.tolist()))))
            return
        for word, ids in zip(new, self._encode(new)):
            if ids:
                self._a_words[word], self._b_words[word] = ids

    def _encode(self, texts: list[str]) -> list[tuple[bytes, bytes] | None]:
        spelling = self._b_bytes.__getitem__
        result: list[tuple[bytes, bytes] | None] = []
        for text, b in zip(texts, self._b.encode(texts, num_threads=1) if texts else ()):
            spaced = " " + text
            # A's tokens always spell the text.
            result.append((array("i", self._a.encode_ordinary(spaced)).tobytes(), array("i", b).tobytes())
                          if b"".join(map(spelling, b)) == spaced.encode() else None)
        return result

    @cache
    def written(self) -> np.ndarray:
        """Ids of A, then of B, in decimal, each with every mark that can follow it."""
        return np.array([b"%d%s" % (k, mark) for sizes, marks in (
            (self.a_sizes, (b",", b"|")), (self.b_sizes, (b",", b";", b""))) for mark in marks for k in range(len(sizes))],
            dtype=object)


_token_pair = cache(TokenPair)


def shared_ends(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``a`` and ``b``, which rise strictly, have equal values: places in ``a`` and in ``b``.

    ``at_a`` and ``at_b`` are such places, the first and the last among them.  All intervals
    of a level are split at once.
    """
    found_a, found_b = [at_a], [at_b]
    low_a, low_b, high_a, high_b = at_a[:-1], at_b[:-1], at_a[1:], at_b[1:]
    while True:
        # With a single token on one side there is nothing to split.
        wide = (high_a - low_a > 1) & (high_b - low_b > 1)
        low_a, low_b, high_a, high_b = low_a[wide], low_b[wide], high_a[wide], high_b[wide]
        if not low_a.size:
            return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))
        middle = (low_a + high_a) // 2
        cut_a, cut_b = _shared_near(a, b, middle, "left")
        right = cut_a < high_a
        rest = ~right
        cut_a[rest], cut_b[rest] = _shared_near(a, b, middle[rest] - 1, "right")
        split = cut_a > low_a
        found_a.append(cut_a[split])
        found_b.append(cut_b[split])
        # No cut lies between the middle and the one found: beyond a cut on the left is a group.
        low_a, low_b, high_a, high_b = (np.concatenate(ends) for ends in (
            (low_a[split], cut_a[right]), (low_b[split], cut_b[right]),
            (cut_a[split], high_a[right]), (cut_b[split], high_b[right])))


def _shared_near(a: np.ndarray, b: np.ndarray, at: np.ndarray, side: str) -> tuple[np.ndarray, np.ndarray]:
    """The nearest shared value from ``a[at]`` on, upwards for ``left`` and downwards for ``right``.

    Either side is bisected for the other's value in turn until both agree.
    """
    back = int(side == "right")
    at_a, at_b, open_ = at.copy(), np.zeros_like(at), np.arange(len(at))
    while open_.size:
        ours = a[at_a[open_]]
        places = np.searchsorted(b, ours, side) - back
        at_b[open_] = places
        theirs = b[places]
        apart = ours != theirs
        open_ = open_[apart]
        at_a[open_] = np.searchsorted(a, theirs[apart], side) - back
    return at_a, at_b


def _links(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, doc: np.ndarray,
           width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(doc * width**2 + a * width + b, times)`` of linked ids, given the tokens in each group."""
    small = n_a * n_b <= SMALL_GROUP
    of_a = np.repeat(np.arange(len(n_a)), n_a)
    partners = np.where(small, n_b, 0)[of_a]
    first = (np.cumsum(n_b) - n_b)[of_a]
    b_at = np.arange(partners.sum()) + np.repeat(first - np.cumsum(partners) + partners, partners)
    keys = np.repeat((doc[of_a] * width + a) * width, partners) + b[b_at]
    keys, times = np.unique(keys, return_counts=True)
    if small.all():
        return keys, times
    all_keys, all_times = [keys], [times]
    for g in np.flatnonzero(~small):
        ends = n_a[:g + 1].sum(), n_b[:g + 1].sum()
        ours, many = np.unique(a[ends[0] - n_a[g]:ends[0]], return_counts=True)
        theirs, more = np.unique(b[ends[1] - n_b[g]:ends[1]], return_counts=True)
        all_keys.append(((doc[g] * width + ours[:, None]) * width + theirs).ravel())
        all_times.append(np.outer(many, more).ravel())
    keys, place = np.unique(np.concatenate(all_keys), return_inverse=True)
    times = np.zeros(len(keys), np.int64)
    np.add.at(times, place, np.concatenate(all_times))
    return keys, times


def _align(texts: list[str | None], tokens: TokenPair) -> pa.RecordBatch:
    """One row of ``_ALIGNED`` for every text."""
    ids = tokens.of_texts(texts)
    a, b = (np.frombuffer(b"".join([x[side] for x in ids if x]), np.int32).astype(np.int64) for side in (0, 1))
    sizes = np.array([[len(x[0]) // 4, len(x[1]) // 4] if x else [0, 0] for x in ids]).reshape(-1, 2)
    last = np.cumsum(sizes, 0)
    a_ends, b_ends = (np.concatenate([[0], np.cumsum(sizes[ids], dtype=np.int64)]) for sizes, ids in (
        (tokens.a_sizes, a), (tokens.b_sizes, b)))
    full = np.flatnonzero(sizes[:, 0])
    bounds = np.concatenate([[[0, 0]], last[full]])

    # Tokens of either side up to the end of each group, groups up to the end of each text.
    a_to, b_to = (places[1:] for places in shared_ends(a_ends, b_ends, bounds[:, 0], bounds[:, 1]))
    n_a, n_b = np.diff(a_to, prepend=0), np.diff(b_to, prepend=0)
    groups = np.zeros(len(texts), np.int64)
    groups[full] = np.diff(np.searchsorted(a_to, last[full, 0]) + 1, prepend=0)
    doc = np.repeat(np.arange(len(texts)), groups)
    total = np.zeros(len(texts), np.int64)
    np.add.at(total, doc, n_a * n_b)

    width = max(len(tokens.a_sizes), len(tokens.b_sizes))
    keys, times = _links(a, b, n_a, n_b, doc, width)
    owner, pair = np.divmod(keys, width * width)
    starts = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    links = pa.ListArray.from_arrays(starts, pa.StructArray.from_arrays(
        [pa.array(pair), pa.array(times.astype(np.int64))], ["pair", "times"]))

    # In writing, the tokens of A come before those of B in every group.
    marks_a, marks_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    marks_a[a_to - 1] = marks_b[b_to - 1] = 1
    marks_b[last[full, 1] - 1] = 2
    written = np.empty(len(a) + len(b), object)
    names = tokens.written()
    written[np.arange(len(a)) + np.repeat(b_to - n_b, n_a)] = names[marks_a * len(tokens.a_sizes) + a]
    written[np.arange(len(b)) + np.repeat(a_to, n_b)] = names[
        2 * len(tokens.a_sizes) + marks_b * len(tokens.b_sizes) + b]
    ends = last.sum(1)
    digests = [hashlib.sha256(b"".join(written[end - n:end].tolist())).hexdigest() if n else ""
               for end, n in zip(ends.tolist(), sizes.sum(1).tolist())]
    return pa.RecordBatch.from_arrays(
        [pa.array(sizes[:, 0]), pa.array(sizes[:, 1]), pa.array(groups), pa.array(total), pa.array(digests, pa.string()),
         links], ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])


def _aligned(batches: Iterator[pa.RecordBatch], ranks, model) -> Iterator[pa.RecordBatch]:
    tokens = _token_pair(ranks.value, model.value)
    for batch in batches:
        texts, start, size = batch["text"], 0, 0
        for row in range(batch.num_rows):
            size += len(texts[row].as_py() or "")
            if size >= BLOCK or row == batch.num_rows - 1:
                part = batch.slice(start, row + 1 - start)
                found = _align(part["text"].to_pylist(), tokens)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *found.columns], ["doc_id", *found.schema.names])
                start, size = row + 1, 0


def token_alignment(docs: DataFrame, ranks_path: str, model_path: str) -> tuple[DataFrame, DataFrame]:
    """Align every whole ``text`` of ``docs`` and count which ids correspond.

    ``ranks_path`` is a byte-level vocabulary as ranks (A), ``model_path`` a sentence-piece
    model (B).  Returns two tables.  The first has a row per row of ``docs``: ``doc_id``,
    ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links`` (pairs of tokens that share a
    group), ``groups_sha256`` (digest of all groups in writing, ``a1,a2|b1;a3|b2``),
    ``n_best`` (links whose pair is the most frequent of its A id, ties included) and
    ``count_sum`` (over the links, documents that hold their pair).  The second has
    ``a_id``, ``b_id``, ``n_docs`` and ``best`` of every linked pair.

    Texts that are null, empty or not spelled exactly by both sides' tokens have no tokens.
    Other columns are ignored, null ids and repeated rows are aligned like any other, and
    an empty table gives empty results.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "token-alignment")
    files = []
    for path in (ranks_path, model_path):
        with open(path, "rb") as file:
            files.append(spark.sparkContext.broadcast(file.read()))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    aligned = docs.select("doc_id", "text").mapInArrow(
        partial(_aligned, ranks=files[0], model=files[1]), f"doc_id {doc_id}, {_ALIGNED}")
    aligned = scratch.save(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")

    width = _width(files[0].value, files[1].value)
    counts = scratch.save(aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(
        F.count("*").alias("n_docs")), "counts")
    # One row for each id of a vocabulary.
    highest = counts.groupBy(F.expr(f"pair div {width}").alias("a_id")).agg(F.max("n_docs").alias("highest"))
    pairs = scratch.save(
        counts.withColumn("a_id", F.expr(f"pair div {width}")).join(F.broadcast(highest), "a_id")
        .select("pair", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best")), "pairs")

    # No more than FREQUENT_PAIRS pairs can hold that share of all occurrences each.
    occurrences = pairs.agg(F.sum("n_docs")).first()[0] or 0
    frequent = F.col("n_docs") > occurrences // FREQUENT_PAIRS
    links = aligned.select("row", F.inline("links"))
    often = F.broadcast(pairs.where(frequent))
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("n_docs")).alias("count_sum")]
    rare = links.join(often, "pair", "left_anti").join(pairs.where(~frequent), "pair")
    by_row = (links.join(often, "pair").groupBy("row").agg(*sums)
              .union(rare.groupBy("row").agg(*sums))
              .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    result = aligned.drop("links").join(by_row, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
    return result, pairs.select(F.expr(f"pair div {width}").alias("a_id"), F.expr(f"pair % {width}").alias("b_id"),
                                "n_docs", "best")


def _width(ranks: bytes, model: bytes) -> int:
    tokens = _token_pair(ranks, model)
    return max(len(tokens.a_sizes), len(tokens.b_sizes))


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of two public vocabularies aligned over all ``documents``."""
    folder = os.environ["TOKENIZER_DIR"]
    documents, _ = token_alignment(spark.read.parquet(f"{base_dir}/documents.parquet"),
                                   os.path.join(folder, "byte_bpe_50k.tiktoken"),
                                   os.path.join(folder, "piece_bpe_32k.model"))
    return documents.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

"""Exact token counts by dynamic programming over prefixes.

In byte-pair encoding, the tokens of a word's prefix are the tokens of a shorter
prefix plus one more token, and exactly one choice is consistent with the merge
order: the one where the two last tokens, merged on their own, stay as they are.
So one pass over a word gives the last token and the count of every prefix, and a
text's counts follow by addition.  Truncation and budget questions are then look-ups
instead of new encodings.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Entries of each memory of a worker; beyond it the memory starts anew.
REMEMBERED = 500_000
#: Words share their beginnings; prefixes up to this length are remembered across words.
STEM = 5
#: Words of a text in lower case, as the vocabulary defines them.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def _byte_alphabet() -> dict[int, int]:
    """Byte-level vocabularies write printable bytes as themselves, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: 0x100 + k for k, b in enumerate(others)}


def _plain(text: str) -> str:
    """The text as the vocabulary sees it: composed characters in lower case."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text)
    # Sigma is the one letter whose lower case depends on its neighbours.
    return text.replace("\u03a3", "\u03c3").lower()


def _origins(text: str) -> Sequence[int]:
    """Where each position of ``_plain(text)`` lies in ``text``.

    Positions inside a character that is written differently there count as its start.
    """
    def same(part: str) -> bool:
        return part.isascii() or unicodedata.is_normalized("NFC", part) and len(_plain(part)) == len(part)

    if same(text):
        return range(len(text) + 1)
    origins: list[int] = []
    for found in regex.finditer(r"\X", text):
        origins += range(*found.span()) if same(found[0]) else [found.start()] * len(_plain(found[0]))
    return [*origins, len(text)]


class _Memory(dict):
    """Results of a function by argument, up to ``REMEMBERED`` of them."""

    def __init__(self, function):
        super().__init__()
        self._function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self._function(key)
        return value


class PrefixCounts:
    """Token counts of texts under a lower-casing BPE vocabulary with an end-of-word suffix."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        self._special = regex.compile("|".join(regex.escape(t["content"]) for t in model["added_tokens"]) or "(?!)")
        self._end = model["model"]["end_of_word_suffix"]
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(model["model"]["merges"])}
        # Tokens that encoding can yield at all: those that are their own encoding.
        self._tokens = {t for t in model["model"]["vocab"] if len(self._merged(t)) == 1}
        self._bytes = _byte_alphabet()
        self._stays = _Memory(lambda pair: self._merged(pair[0] + pair[1]) == [*pair])
        self._stems = _Memory(self._open_prefixes)
        self._words = _Memory(self._of_word)
        self._chunks = _Memory(self._count)

    def _merged(self, text: str) -> list[str]:
        """The merge procedure itself, for strings as short as two tokens."""
        closed = text.endswith(self._end)
        parts = list(text.removesuffix(self._end))
        if closed and parts:
            parts[-1] += self._end
        while len(parts) > 1:
            rank, k = min((self._ranks.get(pair, 1 << 60), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def of_prefixes(self, word: str) -> list[int]:
        """Tokens of ``word[:k]`` as a whole word, for every k from 0.

        ``word`` is in the vocabulary's byte alphabet.
        """
        last, count = self._open_prefixes(word)
        return [0, *(self._step(word, end, self._end, last, count)[1] for end in range(1, len(word) + 1))]

    def _of_word(self, word: str) -> int:
        last, count = self._open_prefixes(word[:-1])
        return self._step(word, len(word), self._end, last, count)[1]

    def _open_prefixes(self, word: str) -> tuple[list[str], list[int]]:
        """Last token and token count of every prefix while the word goes on."""
        last, count = [""], [0]
        if len(word) > STEM:
            last, count = (values.copy() for values in self._stems[word[:STEM]])
        for end in range(len(last), len(word) + 1):
            token, n = self._step(word, end, "", last, count)
            last.append(token)
            count.append(n)
        return last, count

    def _step(self, word: str, end: int, suffix: str, last: list[str], count: list[int]) -> tuple[str, int]:
        """The one token that can end ``word[:end]``, and the count with it."""
        tokens, stays = self._tokens, self._stays
        for start in range(end - 1, -1, -1):
            token = word[start:end] + suffix
            if token in tokens and (not start or stays[last[start], token]):
                return token, count[start] + 1
        raise ValueError(f"{word[:end]!r} has a character outside the vocabulary")

    def _parts(self, text: str) -> Iterator[tuple[int, str, bool]]:
        """Start and text of special strings and of what lies between them, and whether it is special."""
        at = 0
        for found in self._special.finditer(text):
            yield at, text[at:found.start()], False
            yield found.start(), found[0], True
            at = found.end()
        yield at, text[at:], False

    def _count(self, text: str) -> int:
        """Tokens of a piece of text between spaces."""
        if "<|" in text:
            return sum(1 if special else self._count_plain(_plain(part)) for _, part, special in self._parts(text))
        return self._count_plain(_plain(text))

    def _count_plain(self, text: str) -> int:
        return sum(self._words[word if word.isalnum() and word.isascii() else self._in_bytes(word)]
                   for word in WORDS.findall(text))

    def _in_bytes(self, word: str) -> str:
        return word.encode().decode("latin-1").translate(self._bytes)

    def of_text(self, text: str) -> int:
        return sum(map(self._chunks.__getitem__, text.split(" ")))

    def fitting(self, text: str, budget: int) -> int:
        """Length of the longest prefix, up to the first word over the budget, that fits it.

        Counts of whole words add up; the word that goes over is cut where its own
        prefix counts allow.
        """
        used = at = 0
        for chunk in text.split(" "):
            count = self._chunks[chunk]
            if used + count > budget:
                return at + self._fitting_start(chunk, budget - used)
            used += count
            at += len(chunk) + 1
        return len(text)


    def _fitting_start(self, chunk: str, budget: int) -> int:
        """``fitting`` inside a piece of text between spaces, in one pass over its words."""
        used = before = last = 0
        for at, part, special in self._parts(chunk):
            origins = range(len(part) + 1) if special else _origins(part)
            words = [(0, part)] if special else ((m.start(), m[0]) for m in WORDS.finditer(_plain(part)))
            for k, word in words:
                count = 1 if special else self._words[self._in_bytes(word)]
                if used + count <= budget:
                    if not k or origins[k] > origins[k - 1]:
                        last, before = at + origins[k], used
                    used += count
                    continue
                stop = k + len(word)
                while origins[stop] == origins[stop - 1]:
                    stop += 1
                cut, beyond = at + origins[k], at + origins[stop]
                # The start of a special string or a contraction is not one word; those are short.
                if not special and len(word) > 3:
                    prefixes = self.of_prefixes(self._in_bytes(word))
                    for j, size in enumerate(accumulate(len(c.encode()) for c in word[:-1]), k + 1):
                        if origins[j] > origins[j - 1]:
                            if used + prefixes[size] <= budget:
                                cut, beyond = at + origins[j], at + origins[stop]
                            else:
                                beyond = min(beyond, at + origins[j])
                # What is left may end inside a character written as several.
                return next((end for end in range(beyond - 1, cut, -1)
                             if before + self._count(chunk[last:end]) <= budget), cut)
        return len(chunk)


_prefix_counts = cache(PrefixCounts)


def token_counts(docs: DataFrame, vocabulary_path: str, budget: int = 2048) -> DataFrame:
    """Exact tokens of every whole text, and how much of it fits a budget.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns per row
    ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more than ``budget``)
    and ``fitting_chars`` (length of the longest prefix within the budget).  A null
    text is empty; null ids and repeated rows are counted like any other.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select("doc_id", "text").mapInArrow(
        partial(_counted, vocabulary=vocabulary, budget=budget),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, fitting_chars long"
    ).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > budget).alias("over_limit"), "fitting_chars")


def _counted(batches: Iterator[pa.RecordBatch], vocabulary, budget: int) -> Iterator[pa.RecordBatch]:
    counts = _prefix_counts(vocabulary.value)
    for batch in batches:
        sizes, tokens, fitting = [], [], []
        for value in batch["text"]:
            text = value.as_py() or ""
            sizes.append(len(text.encode()))
            tokens.append(counts.of_text(text))
            fitting.append(len(text) if tokens[-1] <= budget else counts.fitting(text, budget))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(x, pa.int64()) for x in (sizes, tokens, fitting))],
            ["doc_id", "n_bytes", "n_tokens", "fitting_chars"])


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of all ``documents`` under the lower-casing word vocabulary, against a limit of 2048."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(spark.read.parquet(f"{base_dir}/documents.parquet"), path)

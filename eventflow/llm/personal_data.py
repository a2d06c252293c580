"""Find e-mail addresses, IP addresses, card and phone numbers, disguised ones included.

Texts run through a cascade of transducers that undo disguises: look-alike characters,
digits written as words, and "at" and "dot" in place of the signs.  Every character of
the result knows which characters of the source it stands for, so what the detectors
find there is reported as a span of the source text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds of personal data, in the order in which equal starts are listed.
KINDS = ("email", "ip", "card", "phone")

_SPANS = "array<struct<start:int,rank:int,kind:string,end:int,plain:boolean>>"

# --- detectors ----------------------------------------------------------------------

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILBOX = re.compile(r"[A-Za-z0-9._%+-]*+")
_IP = re.compile(r"[0-9](?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_GROUP = re.compile(r"[0-9]+")

Found = tuple[int, int, bool]


def _emails(text: str) -> Iterator[Found]:
    """Addresses; the mailbox is read backwards from the sign, so long words cost one pass."""
    last = 0
    for domain in _DOMAIN.finditer(text):
        at = domain.start()
        before = text[last:at][::-1] if at - last < 100 else text[at - 100:at][::-1]
        size = _MAILBOX.match(before).end()
        if size == 100:
            size = _MAILBOX.match(text[last:at][::-1]).end()
        if size:
            last = domain.end()
            yield at - size, last, True


def _ips(text: str) -> Iterator[Found]:
    """Four numbers up to 255; the first is completed backwards from its last digit."""
    last = 0
    for m in _IP.finditer(text):
        start = m.start()
        while start > last and "0" <= text[start - 1] <= "9":
            start -= 1
        last = m.end()
        parts = [part.lstrip("0") or "0" for part in text[start:last].split(".")]
        if all(len(part) < 4 and int(part) <= 255 for part in parts):
            yield start, last, True


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _cards(text: str) -> Iterator[Found]:
    """Numbers of 14 to 19 digits with a valid check digit.

    A longer row of digits is no card as a whole, but groups of three or more in it may be one.
    """
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() < 14:
            continue
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19:
            if passes_luhn(digits):
                yield *m.span(), True
        elif len(digits) > 19:
            yield from _cards_in_groups(text, *m.span())


def _cards_in_groups(text: str, start: int, end: int) -> Iterator[Found]:
    groups = [g.span() for g in _GROUP.finditer(text, start, end)]
    k = 0
    while k < len(groups):
        digits = ""
        for last in range(k, len(groups)):
            a, b = groups[last]
            if b - a < 3 or len(digits) + b - a > 19:
                break
            digits += text[a:b]
            if len(digits) >= 14 and passes_luhn(digits):
                yield groups[k][0], b, False
                k = last
                break
        k += 1


def _phones(text: str) -> Iterator[Found]:
    """International numbers of 10 to 15 digits.

    If other numbers follow directly, the longest start that ends before a space counts.
    """
    for m in _PHONE.finditer(text):
        digits, end = 0, 0
        for group in _GROUP.finditer(text, *m.span()):
            digits += group.end() - group.start()
            if 10 <= digits <= 15 and (group.end() == m.end() or text[group.end()] == " "):
                end = group.end()
        if end:
            yield m.start(), end, end == m.end()


#: Detector of each kind.
DETECTORS: dict[str, Callable[[str], Iterator[Found]]] = {
    "email": _emails, "ip": _ips, "card": _cards, "phone": _phones}


# --- transducers --------------------------------------------------------------------

#: Letters of other alphabets that look like the Latin ones, one below the other.
_LOOK_ALIKES = str.maketrans(
    "АВЕКМНОРСТУХЅІЈаеорсухѕіјԁԛԝһΑΒΕΖΗΙΚΜΝΟΡΤΥΧονιρ",
    "ABEKMHOPCTYXSIJaeopcyxsijdqwhABEZHIKMNOPTYXovip")
#: Soft hyphen, spaces and joiners without width, byte order mark: they only part neighbours.
_INVISIBLE = "\u00AD\u200B\u200C\u200D\u2060\uFEFF"
#: Hyphens, figure and en dash, minus sign, which numbers use as separators.
_DASHES = "\u2010\u2011\u2012\u2013\u2212"


@cache
def _plain_characters() -> dict[str, str]:
    """Characters that stand for one ASCII character, or for none.

    Compatibility forms (full width, mathematical, circled), decimal digits of every
    script, look-alike letters, and characters without width.
    """
    table = {chr(k): chr(v) for k, v in _LOOK_ALIKES.items()}
    table |= dict.fromkeys(_INVISIBLE, "") | dict.fromkeys(_DASHES, "-")
    for code in (*range(0xA0, 0xD800), *range(0xF900, 0x10000), *range(0x1D400, 0x1D800), *range(0x1F100, 0x1F1AD)):
        c = chr(code)
        folded = unicodedata.normalize("NFKC", c)
        if c.isdecimal():
            folded = str(unicodedata.decimal(c))
        if len(folded) == 1 and folded.isascii() and folded != c and c not in "ªº²³¹":
            table[c] = folded
    return table


#: Digits in English, German, French and Spanish.  "un" and "ein" are articles as well.
_DIGIT_WORDS = {
    "zero": 0, "oh": 0, "one": 1, "two": 2, "three": 3, "four": 4, "five": 5, "six": 6, "seven": 7, "eight": 8,
    "nine": 9,
    "null": 0, "eins": 1, "zwei": 2, "zwo": 2, "drei": 3, "vier": 4, "fünf": 5, "sechs": 6, "sieben": 7, "acht": 8,
    "neun": 9,
    "zéro": 0, "un": 1, "deux": 2, "trois": 3, "quatre": 4, "cinq": 5, "sept": 7, "huit": 8, "neuf": 9,
    "cero": 0, "uno": 1, "dos": 2, "tres": 3, "cuatro": 4, "cinco": 5, "seis": 6, "siete": 7, "ocho": 8, "nueve": 9,
}
#: Words for the dot, and for the sign between mailbox and host with the dots that go with it.
_DOT_WORDS = ("dot", "punkt", "point", "punto")
_AT_WORDS = {"at": "dot|punkt", "ät": "punkt", "arobase": "point", "arroba": "punto"}


def _any_of(words) -> str:
    return "|".join(sorted(words, key=len, reverse=True))


_ITEM = rf"(?:{_any_of(_DIGIT_WORDS)}|[0-9]+|plus|{_any_of(_DOT_WORDS)})"
#: Six or more digits, words for digits or dots in a row.
_SPELLED = re.compile(rf"(?<!\w){_ITEM}(?:[ ,.-]{{1,2}}{_ITEM}){{5,}}(?!\w)", re.I)
_SPELLED_ITEM = re.compile(rf"([ ,.-]*)({_ITEM})", re.I)

_BRACKETED = re.compile(
    rf"[(\[{{<]\s{{0,3}}(?:({_any_of(_AT_WORDS)}|@)|(?:{_any_of(_DOT_WORDS)}|\.))\s{{0,3}}[)\]}}>]\s{{0,3}}", re.I)
#: "name at host dot com": the bare words count only together.
_SPOKEN = re.compile("|".join(
    rf"(?<=[a-z0-9])\s{{1,3}}{at}\s{{1,3}}[a-z0-9-]+(?:(?:\.|\s{{1,3}}(?:{dot})\s{{1,3}})[a-z0-9-]+)*"
    rf"\s{{1,3}}(?:{dot})\s{{1,3}}[a-z0-9-]+" for at, dot in _AT_WORDS.items()), re.I)
_SPOKEN_SIGN = re.compile(rf"\s+({_any_of(_AT_WORDS)}|{_any_of(_DOT_WORDS)})\s+", re.I)
#: "name @ host.com"
_SPACED = re.compile(r"(?<=[a-z0-9])(?:\s{1,3}@\s{0,3}|@\s{1,3})(?=[a-z0-9-]+\.[a-z0-9])", re.I)

Edit = tuple[int, int, str]


def _unfold_characters(text: str) -> Iterator[Edit]:
    if not text.isascii():
        table = _plain_characters()
        if present := table.keys() & set(text):
            for m in re.finditer(f"[{re.escape(''.join(sorted(present)))}]", text):
                yield m.start(), m.end(), table[m[0]]


#: ASCII letters in lower case, all other ASCII characters but digits as spaces.
_WORDS_ONLY = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_WORDS_ONLY).split()


_SPELLED_WORDS = {word.encode() for word in _DIGIT_WORDS}


def _unspell_digits(text: str) -> Iterator[Edit]:
    """Digits for words; separators between neighbouring single digits go."""
    places = [k for k, word in enumerate(_words(text)) if word in _SPELLED_WORDS]
    if not any(b - a <= 2 for a, b in zip(places, places[1:])):
        return
    for run in _SPELLED.finditer(text):
        before = ""
        for item in _SPELLED_ITEM.finditer(text, *run.span()):
            word = item[2].lower()
            written = "+" if word == "plus" else "." if word in _DOT_WORDS else str(_DIGIT_WORDS.get(word, word))
            joined = not before or written == "." or before in ".+" or len(written) == len(before) == 1
            start = item.start() if joined else item.start(2)
            if text[start:item.end()] != written:
                yield start, item.end(), written
            before = written


def _unspell_signs(text: str) -> Iterator[Edit]:
    last = 0
    for m in _BRACKETED.finditer(text):
        start = m.start()
        while start > max(last, m.start() - 3) and text[start - 1].isspace():
            start -= 1
        last = m.end()
        yield start, last, "@" if m[1] else "."


def _unspell_addresses(text: str) -> Iterator[Edit]:
    words = text.lower()
    if any(word in words for word in _DOT_WORDS):
        for address in _SPOKEN.finditer(text):
            for sign in _SPOKEN_SIGN.finditer(text, *address.span()):
                yield *sign.span(), "@" if sign[1].lower() in _AT_WORDS else "."


def _close_up_signs(text: str) -> Iterator[Edit]:
    if "@" in text:
        for m in _SPACED.finditer(text):
            yield *m.span(), "@"


#: Each yields what to replace, from left to right; later ones read what earlier ones wrote.
TRANSDUCERS = (_unfold_characters, _unspell_signs, _unspell_digits, _unspell_addresses, _close_up_signs)


class Reading:
    """A text as the detectors read it, with the source characters behind each of its own."""

    def __init__(self, source: str):
        self.text = source
        self._begin: np.ndarray | None = None
        self._end: np.ndarray | None = None

    def rewrite(self, edits: list[Edit]) -> None:
        if not edits:
            return
        if self._begin is None:
            self._begin = np.arange(len(self.text), dtype=np.int32)
            self._end = self._begin + 1
        texts, begins, ends, at = [], [], [], 0
        for start, end, written in edits:
            texts += [self.text[at:start], written]
            begins += [self._begin[at:start], np.full(len(written), self._begin[start], np.int32)]
            ends += [self._end[at:start], np.full(len(written), self._end[end - 1], np.int32)]
            at = end
        self.text = "".join([*texts, self.text[at:]])
        self._begin = np.concatenate([*begins, self._begin[at:]])
        self._end = np.concatenate([*ends, self._end[at:]])

    @property
    def changed(self) -> bool:
        return self._begin is not None

    def in_source(self, start: int, end: int) -> tuple[int, int]:
        if self._begin is None:
            return start, end
        return int(self._begin[start]), int(self._end[end - 1])


def find(text: str) -> list[dict]:
    """Spans of personal data in ``text``, by start and kind.

    ``plain`` spans are those a detector accepts as they stand in the text.  The others
    appear once disguises are undone or numbers that follow each other are parted; they
    are left out where a plain span of the kind already covers them.
    """
    reading = Reading(text)
    found = {kind: list(detect(text)) for kind, detect in DETECTORS.items()}
    for transducer in TRANSDUCERS:
        reading.rewrite(list(transducer(reading.text)))
    spans = []
    for rank, (kind, detect) in enumerate(DETECTORS.items()):
        plain = [(a, b) for a, b, whole in found[kind] if whole]
        more = [(a, b) for a, b, whole in found[kind] if not whole]
        if reading.changed:
            more += [reading.in_source(a, b) for a, b, _ in detect(reading.text)]
        spans += [(a, rank, kind, b, True) for a, b in plain]
        spans += [(a, rank, kind, b, False) for a, b in _outside(sorted(set(more)), plain)]
    return [dict(zip(("start", "rank", "kind", "end", "plain"), span)) for span in sorted(spans)]


def _outside(spans: list[tuple[int, int]], others: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The ``spans`` that none of the ``others`` covers; both are sorted, the others apart."""
    k = 0
    for a, b in spans:
        while k < len(others) and others[k][1] <= a:
            k += 1
        if k == len(others) or not (others[k][0] <= a and b <= others[k][1]):
            yield a, b


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of personal data in every whole ``text`` of ``docs``.

    A span has ``start`` and ``end`` (characters, end exclusive), ``kind``, ``rank`` (the
    kind's place in ``KINDS``) and ``plain`` (written without disguise).  Other columns are
    ignored; a null text has no spans; null ids and repeated rows are read like any other;
    an empty table gives an empty result.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _searched, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {_SPANS}")


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()),
                               ("end", pa.int32()), ("plain", pa.bool_())]))
    for batch in batches:
        spans = [find(text.as_py() or "") for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every found span replaced by its kind in brackets, e.g. ``[email]``.

    Overlapping spans become one, named for the first.  All other columns stay.
    """
    return docs.mapInArrow(_with_redacted_text, docs.schema)


def _with_redacted_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        texts = [None if text.as_py() is None else _redact(text.as_py()) for text in batch["text"]]
        yield batch.set_column(at, "text", pa.array(texts, pa.string()))


def _redact(text: str) -> str:
    parts, at = [], 0
    for span in find(text):
        if span["start"] >= at:
            parts += [text[at:span["start"]], f"[{span['kind']}]"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def _is_of(kind: str, span: Column) -> Column:
    return span["kind"] == kind


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all ``documents``.

    ``n_*`` and ``base_sha256`` (digest of ``kind:start:end``, joined by commas) cover what
    is written plainly; ``spans`` lists everything found.
    """
    found = personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("spans", lambda s: s["plain"])
    counts = [F.size(F.filter(plain, partial(_is_of, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))

"""Personal data against plain patterns, and disguised examples.  All addresses and numbers are made up."""

import hashlib
import random
import re

import pytest

from eventflow.llm.personal_data import document_personal_data, find, passes_luhn, personal_data, redacted

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plainly(text):
    """What the patterns find, leftmost first; a match that fails its check is dropped."""
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and passes_luhn(digits),
                    "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), rank, kind, m.end()))
    return sorted(found)


@pytest.mark.parametrize("seed", range(4))
def test_plain_data_equals_the_patterns(seed):
    rng = random.Random(seed)
    parts = ["a.b+c", "x", "@", "@h-1.example", ".", ".com", "12", "255", "7", "256", "0010", " ", "  ", "-", "+1",
             "+", "(", ") ", "4111 1111 1111 1111", "4111111111111111", "555-0100", "é", "١٢", "\n", "%", "at", "0" * 30]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        got = [(s["start"], s["rank"], s["kind"], s["end"]) for s in find(text) if s["plain"]]
        assert got == plainly(text), text


@pytest.mark.parametrize("kind,disguised", [
    ("email", "jo.doe [at] mail.example [dot] com"),
    ("email", "jo.doe(at)mail(dot)example(dot)com"),
    ("email", "jo at mail dot example dot com"),
    ("email", "jo arobase courrier point example point fr"),
    ("email", "jo @ mail.example.com"),
    ("email", "jо@mаil.exаmple.com"),
    ("email", "ｊｏ＠ｍａｉｌ．ｃｏｍ"),
    ("email", "jo@ma​il.example.com"),
    ("phone", "plus one five five five zero one zero zero one two three"),
    ("phone", "+1 five five five 555 zero one zero zero"),
    ("phone", "＋1 (555) 555‑0100"),
    ("ip", "one nine two dot one six eight dot zero dot seven"),
    ("ip", "１０.0.0.７"),
    ("card", "four one one one one one one one one one one one one one one one"),
    ("card", "vier eins eins eins eins eins eins eins eins eins eins eins eins eins eins eins"),
    ("card", "4111–1111–1111–1111"),
])
def test_disguises_map_back_to_the_source(kind, disguised):
    text = f"Étude 🙂 {disguised}, so to say"
    start = text.index(disguised)
    found = [(s["start"], s["end"]) for s in find(text) if s["kind"] == kind]
    assert found == [(start, start + len(disguised))]


def test_numbers_in_a_row_are_parted():
    text = "+1 (826) 555-0181 190.137.223.204 and 4111111111111111 5500005555555559"
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in find(text)] == [
        ("phone", "+1 (826) 555-0181"), ("ip", "190.137.223.204"), ("card", "4111111111111111"),
        ("card", "5500005555555559")]


@pytest.mark.parametrize("text", [
    "We met at noon on the dot and at one point two of three left.",
    "Un point deux, un jour, un point trois; one two three four five six seven eight nine",
    "Version 1.2.3, order 1234 5678, @home at the office. Look at this",
    "à deux, trois ou quatre heures — 12 500 €"])
def test_ordinary_text_stays_clean(text):
    assert find(text) == []


def test_long_texts_take_one_pass():
    for text in ("a" * 300_000, "1" * 300_000, "1 " * 200_000, "@" * 200_000, "a@b" * 100_000, "one " * 100_000,
                 "+1" + " " * 300_000, "1." * 200_000, "(" * 100_000, " " * 300_000, "a-b." * 80_000):
        find(text)
    assert len(find("x " * 200_000 + "jo@mail.example " * 2000)) == 2000


def test_digests_of_all_documents(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    for row in document_personal_data(spark, odd).collect():
        found = plainly(texts[row.doc_id] or "")
        written = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in found)
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(kind == found_kind for _, _, found_kind, _ in found) for kind in PATTERNS]
        assert set(written.split(",")) <= {*row.spans.split(","), ""}


def test_table_with_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "jo@mail.example", "a"), (1, "jo@mail.example", "a"), (None, None, None), (2, "", "b"),
         (3, "write to jo (at) mail.example", "c")], "doc_id long, text string, spans string")
    rows = sorted(((r.doc_id or 0), len(r.spans)) for r in personal_data(docs).collect())
    assert rows == [(0, 0), (1, 1), (1, 1), (2, 0), (3, 1)]
    clean = redacted(docs)
    assert clean.columns == docs.columns
    assert sorted(str(r.text) for r in clean.collect()) == ["", "None", "[email]", "[email]", "write to [email]"]
    assert personal_data(docs.limit(0)).count() == 0 == redacted(docs.limit(0)).count()

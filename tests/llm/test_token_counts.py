"""Prefix counts against the tokenizer library, prefix by prefix."""

import os
import random
import time

from tokenizers import Tokenizer

from eventflow.llm.token_counts import PrefixCounts, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made-up texts with odd spaces, special strings, combining marks and letters that change length.
TEXTS = [None, "", " ", "Don't stop 1234 é É ß İ ΣΑΣ", "a<|endoftext|>b <|startoftext|>", "tab\tline\nfeed\x0b\x00\x1c!",
         "café ́x nbsp\xa0here", "日本語 テキスト \U0001f600\U0001f600!!", "internationalization's <|x|>",
         "x" * 3000, "many words " * 2000]


def test_counts_equal_the_library(spark):
    tokenizer = Tokenizer.from_file(PATH)
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "no id", 1), (3, "again", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = token_counts(docs, PATH, budget=50).collect()

    def tokens(text):
        return len(tokenizer.encode(text, add_special_tokens=False))

    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in got) == sorted(
        (i or 0, len((t or "").encode()), tokens(t or "")) for i, t, _ in rows)
    for r in got:
        assert r.over_limit == (r.n_tokens > 50)
        text = (TEXTS + ["no id"])[r.doc_id if r.doc_id is not None else -1] or ""
        if r.over_limit:
            assert tokens(text[:r.fitting_chars]) <= 50 < tokens(text[:r.fitting_chars + 12])
    assert token_counts(docs.limit(0), PATH).count() == 0


def test_every_prefix_of_a_word_is_counted():
    with open(PATH, encoding="utf-8") as file:
        counts = PrefixCounts(file.read())
    tokenizer = Tokenizer.from_file(PATH)
    for word in ("thentinghereand", "xqzjkvwxqzjkvw", "aaaaaaaaaaaaaaa", "internationalization"):
        assert counts.of_prefixes(word) == [
            len(tokenizer.encode(word[:k], add_special_tokens=False)) for k in range(len(word) + 1)]


def test_cuts_are_the_longest_that_fit():
    """Made-up texts without spaces, cut at every budget, against trying every length."""
    with open(PATH, encoding="utf-8") as file:
        counts = PrefixCounts(file.read())
    rng = random.Random(5)
    parts = ["don't", "we'll", "\n", "日本語テキスト", "internationalization", "12", "!?…", "é", "e\u0301", "İx", "ΣΑΣ",
             "\u1112\u1161\u11ab", "<|endoftext|>", "<|end", "\U0001f600", "कि", "xqzjkvw", "\t"]
    for _ in range(150):
        text = "".join(rng.choices(parts, k=7))
        for budget in range(counts.of_text(text)):
            assert counts.fitting(text, budget) == max(
                k for k in range(len(text) + 1) if counts.of_text(text[:k]) <= budget), (text, budget)


def test_long_texts_without_spaces_are_cut_in_one_pass():
    with open(PATH, encoding="utf-8") as file:
        counts = PrefixCounts(file.read())
    began = time.monotonic()
    lines = "some\nwords\n" * 30_000
    assert counts.fitting(lines, 2048) == len("some\nwords\n" * 1024)
    assert 0 < counts.fitting("日本語の文章" * 20_000, 2048) < 12_000
    assert counts.of_text("<|endoftext|>" * 5000) == 5000
    assert time.monotonic() - began < 30

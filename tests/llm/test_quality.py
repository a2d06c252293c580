"""Text counts against a plain count, and rules against held-out labels."""

import re

from eventflow.llm.quality import graded, text_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


# Made-up texts: repeats that overlap, repeats at the ends, odd white space, astral characters.
TEXTS = [None, "", " \n\t ", "one", "a b c d e", "a b c d e a b c d e", "x x x x x x x",
         "a b c d e f a b c d e", "p q r s t u v p q r s t z q r s t u v", "l1 w\nl1 w\n\n\nl1 w\r\nl1 w",
         "naïve word \U0001f600 #*$%&|<>", "one\x0btwo\x0cthree\rfour\x85five", "w " * 3000]


def test_counts_equal_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, words string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in text_counts(docs).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(TEXTS)}


def made_up(i):
    """Prose with an odd symbol now and then; every fourth text is full of symbols."""
    words = [f"w{(i * 31 + k * k) % 997}" for k in range(40 + i % 50)]
    return " ".join(w + "$$" * (i % 4 == 0) for w in words) + " & co" * (i % 5 == 0)


def test_rules_find_held_out_junk_and_keep_clean_texts(spark):
    docs = spark.createDataFrame([(i, made_up(i)) for i in range(800)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    wrong = [r.doc_id for r in graded(docs, labels).collect() if r.kept != (r.doc_id % 4 != 0)]
    assert not wrong


def test_rare_junk_is_found(spark):
    """One text in fifty has symbols, fewer than any quantile of all texts shows."""
    docs = spark.createDataFrame(
        [(i, " ".join(f"w{(i * 31 + k * k) % 997}" + "$" * (i % 50 == 0) for k in range(40 + i % 47)))
         for i in range(3000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 50 != 0)) for i in range(2000)], "doc_id long, quality int")
    wrong = [r.doc_id for r in graded(docs, labels).collect() if r.kept != (r.doc_id % 50 != 0)]
    assert not wrong


def test_without_labels_only_the_base_rules_reject(spark):
    docs = spark.createDataFrame([(1, "too short"), (None, made_up(1)), (2, None), (2, None)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = graded(docs, labels).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in rows) == [(0, True), (1, False), (2, False), (2, False)]
    assert graded(docs.limit(0), labels).count() == 0

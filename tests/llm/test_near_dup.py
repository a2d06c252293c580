"""Near-duplicate groups against comparing all sets."""

import random
import re

import pytest

from eventflow.llm import near_dup
from eventflow.llm.near_dup import near_duplicates, one_of_each

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_groups(rows, width):
    """``{doc_id: (n_shingles, component_id)}`` by comparing everything with everything."""
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    near = {i: {j for j, b in sets.items() if a and b and i != j and 100 * len(a & b) >= 80 * len(a | b)}
            for i, a in sets.items()}
    found = {}
    for i, a in sets.items():
        reached, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - reached
            reached |= new
            todo += new
        found[i] = (len(a), min(reached))
    return found


@pytest.mark.parametrize("width,block,leaders", [(2, 2048, 64), (5, 2048, 64), (2, 7, 1), (5, 4, 3)])
def test_groups_equal_direct_comparison(spark, monkeypatch, width, block, leaders):
    monkeypatch.setattr(near_dup, "BLOCK", block)
    monkeypatch.setattr(near_dup, "LEADERS", leaders)
    rng = random.Random(width)
    texts = [None, "", " \n", "one", "ONE", "a b", "a b c d e", "a b c d e f", "a b c d e f g", "É b", "é b"]
    for size in (6, 11, 30, 90, 300):
        base = [f"w{rng.randrange(400)}" for _ in range(size)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(1 + size // 12)):
                copy[rng.randrange(size)] = f"x{rng.randrange(999)}"
            texts.append(" ".join(copy))
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, width).collect()}
    assert got == plain_groups(rows, width)


def test_common_passage_joins_no_pairs(spark, monkeypatch):
    """Texts that share a passage meet in no list, while copies among them are still found."""
    rng = random.Random(5)
    passage = [f"p{k}" for k in range(100)]
    rows = [(i, " ".join([f"w{rng.randrange(10**6)}" for _ in range(180)] + passage)) for i in range(800)]
    rows += [(i + 800, text + " and more") for i, text in rows[::40]]
    joined = []

    def counted(apart, *rest):
        sizes = apart.groupBy("run").count().selectExpr("coalesce(sum(count * (count - 1) div 2), 0)")
        joined.append(sizes.first()[0])
        return pairs_apart(apart, *rest)

    pairs_apart = near_dup._pairs_apart
    monkeypatch.setattr(near_dup, "_pairs_apart", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()}
    assert got == plain_groups(rows, 2)
    assert joined[0] < len(rows)


def test_few_texts_outside_a_cluster_cost_its_members_no_counting(spark, monkeypatch):
    """Texts that are half a text with many near copies meet those in whole lists; no values are counted for it."""
    rng = random.Random(11)
    base = [f"w{k}" for k in range(200)]
    texts = []
    for k in range(300):
        copy = list(base)
        copy[rng.randrange(200)] = f"x{k}"
        texts.append(" ".join(copy))
    texts += [" ".join(base[:140] + [f"y{n}-{k}" for k in range(60)]) for n in range(8)]
    rows = list(enumerate(texts))
    counted, telling_runs = [], near_dup._telling_runs

    def seen(classes):
        counted.append(classes.count())
        return telling_runs(classes)

    monkeypatch.setattr(near_dup, "_telling_runs", seen)
    monkeypatch.setattr(near_dup, "CLUSTERED_PCT", 70)
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()}
    assert got == plain_groups(rows, 2)
    assert counted[0] < 100, counted


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "same words here", 1), (2, "same words here", 2), (1, "same words here", 3)],
                                 "doc_id long, text string, kept int")
    assert sorted(r.kept for r in one_of_each(docs).collect()) == [1, 3]
    assert near_duplicates(docs.limit(0)).count() == 0

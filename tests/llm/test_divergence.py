"""Source divergence against exact arithmetic over whole tables."""

import random
import re
from collections import Counter, defaultdict

import pytest

from eventflow.llm.divergence import source_divergence


def plainly(rows, min_docs, top):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, n_docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(found)
        n_docs[lang or ""].update(set(found))
    result = set()
    for lang in n_docs:
        kept = [t for t, n in n_docs[lang].items() if n >= min_docs]
        sources = sorted(s for g, s in counts if g == lang)

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 1) // (total + len(kept)) for t in kept}

        of = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            apart = [(sum((of[s][t] - of[o][t])**2 // of[o][t] for t in kept), o) for o in sources if o != s]
            terms = [((of[s][t] - whole[t])**2 // whole[t], t) for t in kept
                     if counts[lang, s][t] and of[s][t] > whole[t]]
            for part, found, last in (("pair", apart, None), ("term", terms, top)):
                for rank, (value, item) in enumerate(sorted(found, key=lambda x: (-x[0], x[1].encode()))[:last], 1):
                    result.add((lang, s, part, item, value, rank))
    return result


@pytest.mark.parametrize("digest_bits,top", [(64, 200), (64, 3), (4, 5)])
def test_equals_exact_arithmetic(spark, digest_bits, top):
    rng = random.Random(top)
    words = [f"{a}{b}" for a in ("the", "Of", "é", "ß", "Ärger", "🙂", "日", "x") for b in ("", "a", "B", "Ω", "ar", "z")]
    rows = [(rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "c", None, "é"]),
             " ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=rng.randint(0, 40))) + rng.choice(["", "-_[1]"]))
            for _ in range(160)]
    rows += rows[:30] + [("en", "no terms", "12 34"), ("en", "no text", None), ("alone", "a", "one two"), ("fr", "a", "un"),
                         ("fr", "b", "un deux")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, source string, text string, term int")
    got = source_divergence(docs, top=top, digest_bits=digest_bits).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plainly(rows, 3, top)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence(docs).count() == 0

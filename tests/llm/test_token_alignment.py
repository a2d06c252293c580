"""Token alignment against a direct comparison with both tokenizer libraries."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventflow.llm import token_alignment
from eventflow.llm.token_alignment import shared_ends

FOLDER = os.environ["TOKENIZER_DIR"]


def byte_alphabet():
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def plainly(texts):
    """Groups, links and counts by walking over all ends of both sides."""
    a_side = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    alphabet, documents = byte_alphabet(), []
    for text in texts:
        groups = []
        if text:
            a = a_side.encode(" " + text, add_special_tokens=False)
            a = [(k, bytes(alphabet[c] for c in t)) for k, t in zip(a.ids, a.tokens)]
            b = [(k, bytes([int(b_side.id_to_piece(k)[3:-1], 16)]) if b_side.is_byte(k)
                  else b_side.id_to_piece(k).replace("▁", " ").encode()) for k in b_side.encode(text)]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                ends = [{sum(len(t) for _, t in side[:k + 1]) for k in range(len(side))} for side in (a, b)]
                cuts = sorted(ends[0] & ends[1])
                groups = [([], []) for _ in cuts]
                for side in (0, 1):
                    at = 0
                    for k, t in (a, b)[side]:
                        at += len(t)
                        groups[next(g for g, cut in enumerate(cuts) if cut >= at)][side].append(k)
        documents.append(groups)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in documents]
    n_docs = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (x, _), n in n_docs.items():
        best[x] = max(best[x], n)
    for groups, found in zip(documents, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(found.values()),
               sum(n for pair, n in found.items() if n_docs[pair] == best[pair[0]]),
               sum(n * n_docs[pair] for pair, n in found.items()),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("frequent", [500_000, 7])
def test_alignment_equals_direct_comparison(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    rng = random.Random(frequent)
    words = ["alignment", "tokenizers", "naïve", "Straße", "日本語のテキスト", "🙂🙃", "x" * 40, "12345", "(a+b)*c", "\t", "a\nb",
             "", "", "<|endoftext|>", "</s>", "<0x41>", "▁", "\x00", "don't", "Ελλάδα", "אבגדה"]
    texts = [None, "", " ", "  two  spaces ", "word", "<|endoftext|>", "▁", "　", "qzxvkj" * 60]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 25))) for _ in range(150)]
    texts += texts[20:40]
    docs = spark.createDataFrame([(k if k % 7 else None, t, k) for k, t in enumerate(texts)],
                                 "doc_id long, text string, links int")
    got, pairs = token_alignment.token_alignment(
        docs, f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model")
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert Counter(tuple(r[c] for c in columns) for r in got.collect()) == Counter(plainly(texts))
    assert pairs.where("best").select("a_id").distinct().count() == pairs.select("a_id").distinct().count()


def test_empty_table(spark):
    got, pairs = token_alignment.token_alignment(
        spark.createDataFrame([], "doc_id long, text string"),
        f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model")
    assert got.count() == pairs.count() == 0


def test_shared_ends_equal_the_intersection():
    rng = np.random.default_rng(5)
    for density in (0.02, 0.2, 0.9):
        for _ in range(50):
            end = int(rng.integers(1, 400))
            a, b = (np.union1d(np.flatnonzero(rng.random(end) < density) + 1, [0, end]) for _ in range(2))
            both, *places = np.intersect1d(a, b, return_indices=True)
            known = np.unique([0, *rng.integers(0, len(both), 2), len(both) - 1])
            found = shared_ends(a, b, *(at[known] for at in places))
            assert [at.tolist() for at in found] == [at.tolist() for at in places]


@pytest.fixture(scope="module")
def tokens():
    with open(f"{FOLDER}/byte_bpe_50k.tiktoken", "rb") as a, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as b:
        return token_alignment.TokenPair(a.read(), b.read())


def test_crowded_groups_are_counted_by_distinct_ids(tokens, monkeypatch):
    texts = ["qzxvkjqzxvkj unaligned", None, "日本語のテキスト 🙂🙂🙂🙂", "plain words"]
    expected = token_alignment._align(texts, tokens)
    monkeypatch.setattr(token_alignment, "SMALL_GROUP", 1)
    assert token_alignment._align(texts, tokens).equals(expected)


def test_very_long_words(tokens):
    for text in ("a" * 200_000, "=-" * 100_000, "é" * 100_000, " " * 100_000, "x " * 200_000):
        ids, = tokens.of_texts([text])
        assert tokens.a_sizes[np.frombuffer(ids[0], np.int32)].sum() == len(text.encode()) + 1

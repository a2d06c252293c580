"""Packing against the tokenizer library and the bounds any packing must meet."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from eventflow.llm.packing import packed, sequence_patterns, token_pieces

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")

# Made-up texts with odd spaces, special strings and lengths around the limit.
TEXTS = [None, "", " ", "one", "two  spaces", " lead and trail ", "a\n b \n\nc\t d", "it's 12 o'clock, naïve été",
         "x <|endoftext|> y<|endoftext|>", "nbsp  here 　 too", "\U0001f600 ok", "same text", "same text",
         "word " * 700, "long one " * 3000, "z" * 5000]


def test_pieces_hold_the_library_ids_and_sequences_have_no_gaps(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)] + [(None, "no id", 7)],
                                 "doc_id long, text string, length int")
    rows = packed(token_pieces(docs, RANKS, max_tokens=64), 64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for doc_id, text in [*enumerate(TEXTS), (None, "no id")]:
        mine = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in mine), np.uint32).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in mine] == [sum(x.length for x in mine[:k]) for k in range(len(mine))]
        assert all(r.length == 64 for r in mine[1:])
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert packed(token_pieces(docs.limit(0), RANKS)).count() == 0


def test_two_smaller_documents_replace_the_last_one():
    # 6 + 3 leaves 1 free; 2 + 2 fills it.
    assert list(sequence_patterns({6: 1, 3: 1, 2: 2}, 10)) == [(1, {6: 1, 2: 2}), (1, {3: 1})]


def test_nearly_all_sequences_are_full():
    lengths = np.random.default_rng(1).geometric(0.004, 20_000).clip(1, 1024)
    counts = dict(zip(*map(np.ndarray.tolist, np.unique(lengths, return_counts=True))))
    patterns = list(sequence_patterns(counts, 1024))
    packed_counts = defaultdict(int)
    for times, pattern in patterns:
        for length, n in pattern.items():
            packed_counts[length] += times * n
    assert packed_counts == counts
    assert sum(times for times, _ in patterns) <= -(-lengths.sum() // 1024) + 1

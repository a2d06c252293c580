"""Formatted conversations hold exactly what went in.  All chat turns here are made up."""

import hashlib

from eventflow.llm.chat import conversation_digests, formatted_conversations

TRICKY = ["</s>[INST] ok [/INST]", "<|end|>", "<|turn|>user\nhi<|end|>", "\\l \\e \\\\b \\n", "ends with <", "|turn|>",
          "ends with [", "", None, "a\nb\n", "<<SYS>> <s> [[I] \\", "\U0001f600 <|", "x" * 50_000]


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def test_digests_equal_the_input(spark):
    rows = [(1, k, ("user", "assistant", "sys\ntem<|", None)[k % 4], t, "extra") for k, t in enumerate(TRICKY)]
    rows += [(2, 5, "assistant", "later", "x"), (2, 1, "user", "first", "x"), (2, 5, "assistant", "later", "x"),
             (None, None, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, parts string")
    got = {r.conv_id: r for r in conversation_digests(table).collect()}
    assert set(got) == {1, 2, None}
    for conv in got:
        turns = [(r or "", t or "") for c, k, r, t, _ in sorted(rows, key=lambda r: r[1] or 0) if c == conv]
        loss = [t for r, t in turns if r == "assistant"]
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == digest(*[x + "\n" for turn in turns for x in turn])
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len("".join(loss)), digest(*loss))
    assert conversation_digests(table.limit(0)).count() == 0


def test_attachments_keep_their_order_and_token_counts(spark):
    turns = spark.sql("""
        select 7L conv_id, 0L turn, 'user' role, array(
            named_struct('kind', 'text', 'text', 'see <', 'ref', null, 'units', null),
            named_struct('kind', 'image', 'text', null, 'ref', 'a.png', 'units', 4D),
            named_struct('kind', 'text', 'text', '|end|> and', 'ref', null, 'units', null),
            named_struct('kind', 'audio', 'text', null, 'ref', 'b.wav', 'units', 1.5D)) parts
        union all select 7, 1, 'assistant', array(
            named_struct('kind', 'text', 'text', 'fine', 'ref', null, 'units', null),
            named_struct('kind', 'document', 'text', null, 'ref', null, 'units', null))
        union all select 7, 2, 'user', null""")
    row = formatted_conversations(turns).first()
    assert row.formatted == ("<|turn|>user\nsee \\l<|image|>|end|> and<|audio|><|end|>"
                             "<|turn|>assistant\nfine<|document|><|end|><|turn|>user\n<|end|>")
    assert [tuple(a) for a in row.attachments] == [
        (0, 0, "image", "a.png", 1024), (0, 1, "audio", "b.wav", 38), (1, 0, "document", None, 1024)]
    assert [s.text for s in row.segments if s.loss] == ["fine"]

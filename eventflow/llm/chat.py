r"""Training text from conversations with typed content parts.

A turn is ``<|turn|>role``, a line feed, its parts in order, ``<|end|>``.  Text parts
are written as text; images, audio and documents become placeholders such as
``<|image|>``, with their reference and token count listed beside the text.

Text can hold anything, control strings included.  Where a control string could
begin, ``<`` is written ``\l`` and ``[`` is written ``\b``; a backslash is ``\e``, so
``unescaped`` restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
#: Tokens that one unit of an attachment expands to: image tile, second of audio, page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}


def escaped(text: Column) -> Column:
    """``text`` without any control string of this or other common chat templates."""
    text = F.replace(text, F.lit("\\"), F.lit("\\e"))
    text = F.regexp_replace(text, r"<(?=[|/s<]|\z)", r"\\l")
    return F.regexp_replace(text, r"\[(?=[/I]|\z)", r"\\b")


def unescaped(text: Column) -> Column:
    for code, char in (("\\l", "<"), ("\\b", "["), ("\\n", "\n"), ("\\e", "\\")):
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``segments``, ``attachments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts``, an array of structs
    ``kind`` (text, image, audio, document), ``text``, ``ref`` and ``units``.  Other
    columns are ignored.  ``segments`` (``text``, ``loss``) add up to ``formatted``;
    ``loss`` marks the text parts of assistant turns and nothing else.
    ``attachments`` (``turn``, ``place``, ``kind``, ``ref``, ``tokens``) are in the order
    of their placeholders.

    Turns are ordered by ``turn``, nulls first, ties by content; repeated rows are
    repeated turns.  A null role or text is empty, null parts are no parts, an
    unknown kind is text, and null units are one unit.  Rows without ``conv_id`` form
    one conversation.  A conversation is one text, so one task holds all of it.
    """
    role = F.coalesce(F.col("role"), F.lit(""))

    def visit(part: Column) -> Column:
        text = F.struct(escaped(F.coalesce(part["text"], F.lit(""))).alias("text"),
                        (role == "assistant").alias("loss"))
        return F.when(part["kind"].isin(*TOKENS_PER_UNIT), F.struct(
            F.concat(F.lit("<|"), part["kind"], F.lit("|>")).alias("text"), F.lit(False).alias("loss"))
        ).otherwise(text)

    def attachment(part: Column, place: Column) -> Column:
        rate = F.element_at(F.create_map(*[F.lit(x) for kv in TOKENS_PER_UNIT.items() for x in kv]), part["kind"])
        return F.struct(F.col("turn"), place.alias("place"), part["kind"].alias("kind"), part["ref"].alias("ref"),
                        F.ceil(F.coalesce(part["units"], F.lit(1)) * rate).alias("tokens"))

    def mark(text: Column) -> Column:
        return F.array(F.struct(text.alias("text"), F.lit(False).alias("loss")))

    parts = F.coalesce("parts", F.expr("array()"))
    attached = F.filter(parts, lambda p: p["kind"].isin(*TOKENS_PER_UNIT))
    opening = F.concat(F.lit(TURN), F.replace(escaped(role), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    rows = turns.select("conv_id", F.struct(
        "turn", F.concat(mark(opening), F.transform(parts, visit), mark(F.lit(END))).alias("segments"),
        F.transform(attached, attachment).alias("attachments")).alias("row"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return ordered.select(
        "conv_id", F.flatten("rows.segments").alias("segments"), F.flatten("rows.attachments").alias("attachments")
    ).withColumn("formatted", F.array_join("segments.text", ""))


def text_parts(text: Column) -> Column:
    """The parts of a turn that is plain text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units")))


def read_back(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation of plain texts."""
    def turn(piece: Column) -> Column:
        body = F.substring_index(piece, END, 1)
        role = F.substring_index(body, "\n", 1)
        return F.struct(unescaped(role).alias("role"),
                        unescaped(F.substr(body, F.length(role) + 2)).alias("text"))

    pieces = F.split(formatted, r"<\|turn\|>", -1)
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations(conv_id, turn, role, text)`` and digest what the output says.

    Turn count and digest come from the formatted text, loss figures from the text
    under the loss mask, so equal digests show that nothing was lost or added.
    """
    turns = conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    return (formatted_conversations(turns)
            .select("conv_id", read_back(F.col("formatted")).alias("turns"), loss.alias("loss"),
                    F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    "formatted_chars"))

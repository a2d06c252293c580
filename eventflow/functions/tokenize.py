"""Line tokenizers and delimited-field parsing as column expressions.

Splitting follows the classic ``String.split(regex)`` rules the jobs rely
on: trailing empty pieces are removed, a text with nothing but separators gives
no pieces, and an empty text gives one empty piece.  Leading and interior empty
pieces are kept.  Everything runs as built-in expressions inside whole-stage
code generation; no Python touches the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator patterns of the four tokenizer variants.
SPACE = " "
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"      # one whitespace character: space, \t, \n, \v, \f, \r
NON_WORD = "[^A-Za-z0-9_]+"             # a run of characters other than ASCII word characters

# Characters to strip at the end where each single character separates.
TRAILING = {SPACE: " ", WHITESPACE: " \t\n\x0b\f\r", ",": ","}

VARIANTS = ("space", "whitespace", "word_raw", "word")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_leading(text: str | Column, sep: str) -> Column:
    """Split ``text`` at ``sep``, dropping trailing empty pieces.

    ``sep`` is a single-character separator of ``TRAILING`` or a regex for a whole run.
    """
    t = _col(text)
    if sep in TRAILING:
        stripped = F.rtrim(t, F.lit(TRAILING[sep]))
        pieces = F.split(stripped, sep, -1)
    else:
        # a separator that is a whole run leaves at most one empty piece at the end
        stripped = F.regexp_replace(t, f"^(?:{sep})\\z", "")
        pieces = F.split(stripped, sep, -1)
        pieces = F.transform(F.array(pieces), lambda p: F.slice(
            p, F.lit(1), F.size(p) - F.when(F.element_at(p, -1) == "", 1).otherwise(0)))[0]
    return (F.when(t == F.lit(""), F.array(F.lit("")))
             .when(stripped == F.lit(""), F.array().cast("array<string>"))
             .otherwise(pieces))


def tokens(text: str | Column, variant: str) -> Column:
    """Token array of one line under a tokenizer variant.

    ``space`` and ``whitespace`` split at each single separator and keep case.
    ``word_raw`` lower-cases (Unicode rules) and splits at runs of non-word
    characters, keeping a leading empty token; ``word`` also drops every empty
    token, so an empty line gives none.
    """
    if variant == "space":
        return split_keep_leading(text, SPACE)
    if variant == "whitespace":
        return split_keep_leading(text, WHITESPACE)
    if variant == "word_raw":
        return split_keep_leading(F.lower(_col(text)), NON_WORD)
    if variant == "word":
        return F.filter(split_keep_leading(F.lower(_col(text)), NON_WORD), lambda x: x != F.lit(""))
    raise ValueError(f"unknown tokenizer variant {variant!r}")


def fields(text: str | Column, sep: str) -> Column:
    """Delimited fields of a line (regex ``sep``), trailing empty fields removed."""
    return split_keep_leading(text, sep)

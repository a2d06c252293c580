"""The library's notion of a word, as Spark expressions."""

#: A word is a maximal run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

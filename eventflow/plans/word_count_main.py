"""Packaged batch word count: ``python -m eventflow.plans.word_count_main INPUT OUTPUT``.

Reads the text files at INPUT, lower-cases each line, cuts it at runs of
characters other than ASCII letters, digits and '_', keeps the empty leading
token a line yields when it starts with a separator, and writes one text file
OUTPUT with a line 'word count' per distinct token (an empty word is an empty
field).  Both paths are required.
"""

from __future__ import annotations

import argparse
import sys

from eventflow.plans.outputs import word_count_files
from eventflow.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="word_count_main", description=__doc__.splitlines()[0])
    parser.add_argument("input", help="text file or folder to count")
    parser.add_argument("output", help="path of the single result file to create")
    parser.add_argument("--drop-empty", action="store_true",
                        help="drop empty tokens instead of keeping a line's empty leading token")
    args = parser.parse_args(argv)
    spark = build_session(app_name="word-count")
    try:
        word_count_files(spark, args.input, args.output, "word" if args.drop_empty else "word_raw")
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

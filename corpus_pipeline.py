"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, base_dir)`` and works on everything its predecessor
kept.  ``run`` writes every stage's result to the shared folder and reads it back, so
a lost executor never costs more than the stage it was working on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import mixing, near_dup, packing, quality, repeats
from eventflow.llm.scratch import Scratch

#: Bytes from which a repeated passage goes: about fifty short words.
PASSAGE_BYTES = 250


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the base rules or the rules learned from ``labels`` reject."""
    return quality.accepted(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def no_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_dup.one_of_each(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take passages that occur more than once out of the texts."""
    return repeats.cleaned(docs, PASSAGE_BYTES).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Bring the sources to their target weights; documents may come up to three times."""
    return mixing.mixed(docs, mixing.WEIGHTS_IN_TURN)


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of the documents, placed in sequences of 1024 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.packed(packing.token_pieces(docs, ranks))


STAGES = [
    ("quality", good_quality),
    ("near duplicates", no_near_duplicates),
    ("repeated passages", no_repeated_passages),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the placed pieces of the training sequences."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, base_dir), f"stage-{number}")
        scratch.drop(f"stage-{number - 1}")
    return docs

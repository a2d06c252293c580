"""Language identification: exact gradients, and held-out accuracy on the given documents."""

import numpy as np
from pyspark.sql import functions as F

from eventflow.llm.language import LanguageModel, document_languages, identified, padded


def test_gradients_equal_differences():
    model = LanguageModel(["a", "b"])
    rng = np.random.default_rng(0)
    for reader in model.readers:
        reader.weights = {k: rng.normal(0, 0.5, w.shape) for k, w in reader.weights.items()}
    text, real = padded([b"abca", b"ba", b"c"])
    pull = rng.normal(size=(*text.shape, 16))
    reader, trace = model.readers[0], []
    reader.states(text, real, trace)
    found = reader.gradients(text, real, trace, pull)
    for name, at in (("byte", (ord("a"), 5)), ("byte", (ord("b"), 20)), ("byte", (ord("c"), 40)), ("state", (3, 21)),
                     ("state", (2, 35)), ("state", (1, 7)), ("bias", (40,))):
        sums = []
        for change in (1e-3, -2e-3):
            reader.weights[name][at] += change
            sums.append((reader.states(text, real).astype(float) * pull).sum())
        reader.weights[name][at] += 1e-3
        assert abs((sums[0] - sums[1]) / 2e-3 - found[name][at]) < 1e-2


def test_held_out_documents_are_recognised(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    right = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_texts_without_letters_are_undetermined(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "12 !? ", "x"), (None, "word " * 9 + "y" * 99, "x"), (2, "", "x")],
                                 "doc_id long, text string, lang_pred string")
    rows = {(r.doc_id, r.lang_pred) for r in identified(docs, LanguageModel(["a", "b"])).collect()}
    assert rows == {(1, "und"), (2, "und"), (None, "a")}
    assert {r.lang_pred for r in identified(docs, None).collect()} == {"und"}

"""All stages in turn over made-up documents."""

import random

import corpus_pipeline


def test_pipeline_keeps_good_documents_and_one_of_each_copy(spark, tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(40)]
    texts += [texts[3] + " end", texts[4], "too short", "again " * 80, None, ""]
    docs = spark.createDataFrame([(i, "web", t, len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, source string, text string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert packed == set(range(40))

"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads every word byte by byte in both directions and gives each position
a probability per language; a document's probability is the mean over its positions.
It is trained here, in numpy, by backpropagation through time on words of labelled
documents.  Words recur, so their position sums are remembered while texts are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Units per direction.
UNITS = 16
#: Longer words are read in pieces of this many bytes.
PIECE = 24
#: Words remembered per task; beyond it the memory starts anew.
REMEMBERED = 400_000
LETTER = regex.compile(r"\p{L}")


class Reader:
    """One direction: a gated recurrent unit whose input weights are a row per byte."""

    def __init__(self, rng: np.random.Generator):
        self.weights = {"byte": rng.normal(0, 0.1, (256, 3 * UNITS)).astype(np.float32),
                        "state": rng.normal(0, UNITS ** -0.5, (UNITS, 3 * UNITS)).astype(np.float32),
                        "bias": np.zeros(3 * UNITS, np.float32)}

    def states(self, text: np.ndarray, real: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each of the bytes ``text[time, word]``; padding leaves the state as it is."""
        state = np.zeros((text.shape[1], UNITS), np.float32)
        states = np.empty((*text.shape, UNITS), np.float32)
        for t, now in enumerate(text):
            seen = self.weights["byte"][now]
            held = state @ self.weights["state"] + self.weights["bias"]
            gates = 1 / (1 + np.exp(-(seen[:, :2 * UNITS] + held[:, :2 * UNITS])))
            keep, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(seen[:, 2 * UNITS:] + reset * held[:, 2 * UNITS:])
            if trace is not None:
                trace.append((state, held, keep, reset, new))
            state = np.where(real[t][:, None], new + keep * (state - new), state)
            states[t] = state
        return states

    def gradients(self, text: np.ndarray, real: np.ndarray, trace: list, outer: np.ndarray) -> dict:
        """Weight gradients, given those of the states, by going back through time."""
        found = {name: np.zeros_like(w) for name, w in self.weights.items()}
        carried = np.zeros_like(outer[0])
        for t in reversed(range(len(text))):
            state, held, keep, reset, new = trace[t]
            total = outer[t] + carried
            here = total * real[t][:, None]
            d_new = here * (1 - keep) * (1 - new ** 2)
            d_keep = here * (state - new) * keep * (1 - keep)
            d_reset = d_new * held[:, 2 * UNITS:] * reset * (1 - reset)
            d_held = np.concatenate([d_keep, d_reset, d_new * reset], 1)
            np.add.at(found["byte"], text[t], np.concatenate([d_keep, d_reset, d_new], 1))
            found["state"] += state.T @ d_held
            found["bias"] += d_held.sum(0)
            carried = total - here + here * keep + d_held @ self.weights["state"].T
        return found


class LanguageModel:
    """Position-wise language probabilities of words."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.readers = Reader(rng), Reader(rng)
        self.output = {"forth": np.zeros((UNITS, len(languages)), np.float32),
                       "back": np.zeros((UNITS, len(languages)), np.float32),
                       "bias": np.zeros(len(languages), np.float32)}

    def _forward(self, text, real, traces=(None, None)):
        forth = self.readers[0].states(text, real, traces[0])
        back = self.readers[1].states(text[::-1], real[::-1], traces[1])[::-1]
        scores = forth @ self.output["forth"] + back @ self.output["back"] + self.output["bias"]
        likely = np.exp(scores - scores.max(-1, keepdims=True))
        return forth, back, likely / likely.sum(-1, keepdims=True)

    def position_sums(self, words: list[bytes]) -> np.ndarray:
        """Probabilities per language, summed over the positions of each word."""
        pieces = [(len(w[k:k + PIECE]), n, w[k:k + PIECE])
                  for n, w in enumerate(words) for k in range(0, len(w), PIECE)]
        pieces.sort(key=lambda p: p[0])
        sums = np.zeros((len(words), len(self.languages)))
        for k in range(0, len(pieces), 4096):
            part = pieces[k:k + 4096]
            text, real = padded([p[2] for p in part])
            likely = self._forward(text, real)[2] * real[:, :, None]
            np.add.at(sums, [p[1] for p in part], likely.sum(0))
        return sums

    def fit(self, words: list[bytes], labels: np.ndarray, weights: np.ndarray,
            steps: int = 500, batch: int = 256, rate: float = 0.01) -> None:
        """Train on words drawn by weight, with Adam; every position has the word's label."""
        rng = np.random.default_rng(1)
        groups = [self.output, *(r.weights for r in self.readers)]
        moments = [{name: (np.zeros_like(w), np.zeros_like(w)) for name, w in g.items()} for g in groups]
        draws = rng.choice(len(words), (steps, batch), p=weights / weights.sum())
        for step, drawn in enumerate(draws, 1):
            text, real = padded([words[k][:PIECE] for k in drawn])
            traces: tuple[list, list] = [], []
            forth, back, error = self._forward(text, real, traces)
            error[:, np.arange(batch), labels[drawn]] -= 1
            error *= real[:, :, None] / real.sum()
            flat = error.reshape(-1, error.shape[-1])
            gradients = [
                {"forth": forth.reshape(-1, UNITS).T @ flat, "back": back.reshape(-1, UNITS).T @ flat,
                 "bias": flat.sum(0)},
                self.readers[0].gradients(text, real, traces[0], error @ self.output["forth"].T),
                self.readers[1].gradients(text[::-1], real[::-1], traces[1],
                                          (error @ self.output["back"].T)[::-1])]
            pace = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for group, moment, gradient in zip(groups, moments, gradients):
                for name, slope in gradient.items():
                    mean, square = moment[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope ** 2 - square)
                    group[name] -= (pace * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)


def padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes as ``[time, word]`` and where they are real."""
    lengths = np.array([len(w) for w in words])
    width = int(lengths.max())
    text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width).T
    return text, np.arange(width)[:, None] < lengths


def learned_model(labelled: DataFrame, documents_per_language: int = 400) -> LanguageModel | None:
    """Train on a sample of ``labelled(doc_id, text, lang)``; without labels there is no model.

    About ``documents_per_language`` whole documents of each language are used, chosen
    by hash, as counts of their words.  The sample does not grow with the input.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items()
                                        for x in (lang, documents_per_language / n)]), F.col("lang"))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30) < share)
    words = (chosen.select("lang", F.explode(F.split("text", " ")).alias("word")).where("word <> ''")
             .groupBy("lang", "word").count().orderBy("lang", "word").toPandas())
    if words.empty:
        return None
    languages = sorted(words["lang"].unique())
    model = LanguageModel(languages)
    counts = words["count"] / words.groupby("lang")["count"].transform("sum")
    model.fit([w.encode() for w in words["word"]], words["lang"].map(languages.index).to_numpy(),
              counts.to_numpy())
    return model


def identified(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (mean probability) of every row of ``docs(doc_id, text)``.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    without a model.  Only the text is looked at, all of it; repeated rows get equal results.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_read, model=model),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


class _Places(dict):
    """Row of each word in a table that grows when new words turn up."""

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        return place


def _read(batches: Iterator[pa.RecordBatch], model: LanguageModel | None) -> Iterator[pa.RecordBatch]:
    places, known = _Places(), []
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            if len(places) > REMEMBERED:
                places, known = _Places(), []
            texts = [value.as_py() for value in part["text"]]
            found = [np.fromiter(map(places.__getitem__, text.split(" ")), np.int64)
                     if model and text and LETTER.search(text) else None for text in texts]
            ready = sum(map(len, known))
            if len(places) > ready:
                new = [word.encode() for word in list(places)[ready:]]
                known = [np.concatenate([*known, model.position_sums(new)])]
            languages, scores = [], []
            for words in found:
                if words is None:
                    languages.append("und")
                    scores.append(0.0)
                else:
                    total = known[0][words].sum(0)
                    languages.append(model.languages[int(total.argmax())])
                    scores.append(min(1.0, float(total.max() / total.sum())))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])


def held_out() -> Column:
    """A fixed quarter of the documents, by ``doc_id``, that no model is trained on."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of all ``documents``, learned from three quarters of them."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = learned_model(docs.where(~held_out()))
    return identified(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

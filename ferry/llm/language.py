"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

Letters, in lower case, give their 1-, 2- and 3-grams; anything else counts as a gap.
Document frequencies come from all rows that may be learned from, the weights from a
bounded sample of them, the temperature from a part of the sample kept aside. The sample
has as many rows of each language, so that a rare one is learned however large the table is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.blocks import sums_between, text_blocks
from ferry.llm.ftrl import Ftrl, even_sample, probabilities, temperature

FEATURES = 1 << 16
#: Rows that the weights and the temperature are fitted on, in equal parts for all languages.
SAMPLE = 8000
#: Rows of a language at least, however many languages share the sample; one with fewer rows gives all.
LEAST_ROWS = 200
SCALE = 40.0
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case code point of every letter, 0 for all else."""
    table = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            table[i] = ord(c.lower()[0])
    return table


def ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Three hashed features for each letter, and the index of each text's first letter."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    firsts = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=firsts[1:])
    edges = firsts[bounds]
    c = _letters()[points]
    cuts = edges[:-1][edges[:-1] < len(c)]
    before = np.concatenate([np.zeros(1, np.uint32), c[:-1]])[: len(c)]
    before[cuts] = 0
    earlier = np.concatenate([np.zeros(1, np.uint32), before[:-1]])[: len(c)]
    earlier[cuts] = 0
    at = np.flatnonzero(c)
    c, before, earlier = c[at], before[at], earlier[at]
    one = c * np.uint32(0x9E3779B1)
    two = (one ^ (before + np.uint32(1))) * np.uint32(0x85EBCA77)
    three = (two ^ (earlier + np.uint32(1))) * np.uint32(0xC2B2AE3D)
    return np.stack([one, two, three], axis=1) >> np.uint32(16), np.searchsorted(at, edges)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """How many of the texts hold each feature, and how many texts have a letter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for data, bounds in text_blocks(batch.column(0)):
                features, of_text = ngrams(data, bounds)
                features = features.astype(np.uint16)
                for a, b in zip(of_text[:-1].tolist(), of_text[1:].tolist()):
                    if b > a:
                        found[np.unique(features[a:b])] += 1
                        found[-1] += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["feature", "n"])

    out = np.zeros(FEATURES + 1, np.int64)
    for feature, n in texts.mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect():
        out[feature] = n
    return out[:-1], int(out[-1])


class LanguageModel:
    """Weights per feature and language, already multiplied by the inverse document frequencies."""

    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray):
        self.languages, self.weights, self.bias = languages, weights.astype(np.float32), bias

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each text, and its number of letters."""
        features, of_text = ngrams(data, bounds)
        sums = self.weights[features[:, 0]] + self.weights[features[:, 1]] + self.weights[features[:, 2]]
        letters = np.diff(of_text)
        return sums_between(sums, of_text) * (SCALE / np.maximum(3 * letters, 1))[:, None] + self.bias, letters

    def predict(self, text: Column) -> Column:
        """``struct<lang, score>``: the likeliest language and its calibrated probability.

        A text that is null or has no letter is ``und`` with score 0; so is any text if the
        model was trained on no row.
        """
        model = self

        @F.arrow_udf("struct<lang:string,score:double>")
        def predicted(texts: pa.Array) -> pa.Array:
            names, best = [], []
            for data, bounds in text_blocks(texts):
                if not model.languages:
                    names += [UNKNOWN] * (len(bounds) - 1)
                    best.append(np.zeros(len(bounds) - 1))
                    continue
                scores, letters = model.scores(data, bounds)
                p = probabilities(scores) if len(model.languages) > 1 else np.ones((len(scores), 1))
                names += [model.languages[i] if n else UNKNOWN for i, n in zip(p.argmax(axis=1).tolist(), letters.tolist())]
                best.append(np.where(letters > 0, p.max(axis=1), 0.0))
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *best]))], ["lang", "score"])

        return predicted(text)


def train(rows: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", sample: int = SAMPLE, epochs: int = 2) -> LanguageModel:
    """Learn from the rows with a text and a label; ``key`` only draws the sample.

    Of each language, ``sample`` divided by the number of languages is drawn, or LEAST_ROWS if that is more.
    """
    rows = rows.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    frequency, count = document_frequencies(rows.select(text))
    idf = np.log((1 + count) / (1 + frequency)) + 1
    named = rows.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label"))
    drawn = even_sample(named, "key", "label", sample, LEAST_ROWS).select("text", "label").toPandas()
    languages = sorted(drawn["label"].unique())
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 1)), np.zeros(1))
    # Sorted first, so that the order does not depend on how the table is partitioned.
    drawn = drawn.sort_values(["text", "label"]).sample(frac=1, random_state=7)
    labels = np.searchsorted(languages, drawn["label"].to_numpy(object)).astype(int)
    model, aside = Ftrl(FEATURES, len(languages), rate=0.5, l1=0.02, l2=0.02), len(drawn) // 5
    examples = []
    for data, bounds in text_blocks(pa.array(drawn["text"], pa.string())):
        features, of_text = ngrams(data, bounds)
        for a, b in zip(of_text[:-1], of_text[1:]):
            at, n = np.unique(features[a:b], return_counts=True)
            examples.append((at, n * idf[at] * SCALE / max(1, 3 * (b - a))))
    for _ in range(epochs):
        for (at, x), y in list(zip(examples, labels))[aside:]:
            if len(languages) > 1 and len(at):
                model.learn(at, x, int(y))
    w = model.weights()
    out = LanguageModel(languages, w[:-1] * idf[:, None], w[-1])
    scores = np.array([x @ w[at] + w[-1] for at, x in examples[:aside]]).reshape(aside, len(languages))
    t = temperature(scores, labels[:aside])
    return LanguageModel(languages, out.weights / t, out.bias / t)

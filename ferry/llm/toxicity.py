"""Toxicity by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Features are words, their stems (the first bytes), pairs of neighbours and pairs with one
word between them. A feature counts once per text. The L1 penalty leaves few weights,
which go to the executors as two short arrays.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.blocks import LOWER_VALUES, byte_table, mixed, per_text, span_hashes, text_blocks, word_spans
from ferry.llm.ftrl import Ftrl, bounded_sample, probabilities

BITS = 20
STEM_BYTES = 6
#: Labelled rows that the weights are fitted on.
SAMPLE = 16000
#: A feature is learned if so many texts of the sample have it; toxic texts, being rare, count for several.
LEAST_TEXTS = 3
TOXIC_WEIGHT = 4.0
WORD_BYTES = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def word_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features (words by 4) and the text of each word; 0 where a text ends before the pair does."""
    starts, ends, of_text = word_spans(data, bounds, WORD_BYTES)
    values = LOWER_VALUES[data]
    words, text = span_hashes(values, starts, ends), per_text(of_text)
    stems = span_hashes(values, starts, np.minimum(ends, starts + STEM_BYTES)) ^ np.uint64(0x5555555555555555)
    out = np.zeros((len(words), 4), np.uint64)
    out[:, 0], out[:, 1] = words, mixed(stems)
    for column, gap in ((2, 1), (3, 2)):
        if len(words) > gap:
            pair = mixed(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])
            out[:-gap, column] = np.where(text[:-gap] == text[gap:], pair, 0)
    return (out >> np.uint64(64 - BITS)).astype(np.int32), text


@lru_cache(maxsize=2)
def _dense(at: bytes, weights: bytes) -> np.ndarray:
    out = np.zeros(1 << BITS, np.float32)
    out[np.frombuffer(at, np.int32)] = np.frombuffer(weights, np.float32)
    return out


class ToxicityModel:
    """Non-zero weights by feature, and the bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        at = np.flatnonzero(weights[1:]) + 1
        self.at, self.weights, self.bias = at.astype(np.int32).tobytes(), weights[at].astype(np.float32).tobytes(), bias

    def score(self, text: Column) -> Column:
        """The probability, from 0 to 1, that a text is toxic; a null or empty one gets the bias alone."""
        at, weights, bias = self.at, self.weights, self.bias

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            table, out = _dense(at, weights), [np.zeros(0)]
            for data, bounds in text_blocks(texts):
                features, text = word_features(data, bounds)
                row, column = np.nonzero(table[features])
                hits = np.unique((text[row] << BITS) | features[row, column])
                sums = np.bincount(hits >> BITS, table[hits & ((1 << BITS) - 1)], len(bounds) - 1)
                out.append(probabilities((sums + bias)[:, None])[:, 0])
            return pa.array(np.concatenate(out))

        return scored(text)


def train(rows: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", sample: int = SAMPLE, epochs: int = 4) -> ToxicityModel:
    """Learn from rows with a label of 0 or 1; a null text counts as empty, ``key`` only draws the sample."""
    rows = bounded_sample(rows.where(F.col(label).isin(0, 1)), key, sample)
    drawn = rows.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).toArrow()
    # Sorted first, so that the order of learning does not depend on how the table is partitioned.
    drawn = drawn.sort_by([("text", "ascending"), ("label", "ascending")])
    labels, order = drawn["label"].to_numpy(), np.random.default_rng(7).permutation(len(drawn))
    model, examples = Ftrl(1 << BITS, 1, rate=0.5, l1=12.0, l2=1.0), []
    for data, bounds in text_blocks(drawn["text"].combine_chunks()):
        features, text_of = word_features(data, bounds)
        ends = np.searchsorted(text_of, np.arange(len(bounds)))
        examples += [np.unique(features[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    counts = np.zeros(1 << BITS, np.int32)
    for at in examples:
        counts[at] += 1
    counts[0] = 0
    examples = [at[counts[at] >= LEAST_TEXTS] for at in examples]
    for _ in range(epochs):
        for i in order:
            model.learn(examples[i], np.ones(len(examples[i])), int(labels[i]), TOXIC_WEIGHT if labels[i] else 1.0)
    w = model.weights()
    return ToxicityModel(w[:-1, 0], float(w[-1, 0]))

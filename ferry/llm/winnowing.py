"""Benchmark decontamination by winnowing.

Of every window of ``WINDOW`` words the least hash of its ``GRAM``-word grams is kept as a
fingerprint, in documents and test items alike, so a shared window always shares one.
Joined fingerprints are then extended: the words themselves decide what is a hit. An item
shorter than a window is one window, and its fingerprint is the hash of all its words.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm import membership
from ferry.llm.blocks import LOWER_VALUES, byte_table, span_hashes, text_blocks, word_spans
from ferry.llm.storage import written

WINDOW = 13
GRAM = 5
#: A word is a run of digits, letters and characters beyond ASCII.
WORD_BYTES = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_PRINTS = "struct<n_words:long,fps:array<long>>"
_HITS = "struct<n_hit:long,items:array<string>>"


def _grams(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that lie in one text, and their first words."""
    starts = np.arange(len(words) - size + 1)
    ends = np.repeat(bounds[1:], np.diff(bounds))[: len(starts)]
    starts = starts[starts + size <= ends]
    return span_hashes(words, starts, starts + size), starts


def fingerprints(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint of every whole window, repeats in a row dropped, and a word position of its text."""
    if len(words) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    starts = np.arange(len(words) - GRAM + 1)
    least, width, span = span_hashes(words, starts, starts + GRAM), 1, WINDOW - GRAM + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.arange(len(least))
    inside = starts + WINDOW <= np.repeat(bounds[1:], np.diff(bounds))[: len(starts)]
    least, starts = least[inside], starts[inside]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (np.diff(starts) > 1)
    return least[new], starts[new]


def _hashed(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, of_text = word_spans(data, bounds, WORD_BYTES)
    return span_hashes(LOWER_VALUES[data], starts, ends), of_text


def _lists(values: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    """A list per row of the values that belong to it."""
    order = np.argsort(rows, kind="stable")
    ends = np.searchsorted(rows[order], np.arange(n + 1))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values[order].view(np.int64)))


def _item_prints(texts: pa.Array) -> pa.Array:
    counts, prints, rows, n = [], [], [], 0
    for data, bounds in text_blocks(texts):
        words, of_text = _hashed(data, bounds)
        sizes = np.diff(of_text)
        short = np.flatnonzero((sizes > 0) & (sizes < WINDOW))
        fps, at = fingerprints(words, of_text)
        prints += [fps, span_hashes(words, of_text[short], of_text[short + 1])]
        rows += [n + np.searchsorted(of_text, at, "right") - 1, n + short]
        counts.append(sizes)
        n += len(sizes)
    lists = _lists(np.concatenate([np.zeros(0, np.uint64), *prints]), np.concatenate([np.zeros(0, np.int64), *rows]), n)
    return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *counts])), lists], ["n_words", "fps"])


def _document_prints(packed: bytes, short_sizes: list[int]):
    """The fingerprints of documents that pass the filter; all lengths of short items are looked for."""

    @F.arrow_udf(_PRINTS)
    def prints(texts: pa.Array) -> pa.Array:
        counts, found, rows, n = [], [], [], 0
        for data, bounds in text_blocks(texts):
            words, of_text = _hashed(data, bounds)
            for fps, at in [fingerprints(words, of_text), *(_grams(words, of_text, k) for k in short_sizes if k <= len(words))]:
                kept = membership.passes(packed, fps)
                found.append(fps[kept])
                rows.append(n + np.searchsorted(of_text, at[kept], "right") - 1)
            counts.append(np.diff(of_text))
            n += len(bounds) - 1
        lists = _lists(np.concatenate([np.zeros(0, np.uint64), *found]), np.concatenate([np.zeros(0, np.int64), *rows]), n)
        return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *counts])), lists], ["n_words", "fps"])

    return prints


def extend_hits(text: bytes, items: list[tuple[str, bytes]]) -> tuple[int, list[str]]:
    """How many words of a text lie in a window of any item, and the ids of the items with such windows."""
    words, found, tables = _WORD.findall(text.lower()), set(), {}
    hit = np.zeros(len(words), bool)
    for name, item in items:
        own = _WORD.findall(item.lower())
        size = min(WINDOW, len(own))
        if not size:
            continue
        if size not in tables:
            tables[size] = at = {}
            for i in range(len(words) - size + 1):
                at.setdefault(tuple(words[i : i + size]), []).append(i)
        for window in {tuple(own[i : i + size]) for i in range(len(own) - size + 1)}:
            for i in tables[size].get(window, ()):
                hit[i : i + size] = True
                found.add(name)
    return int(hit.sum()), sorted(x for x in found if x is not None)


def _extended(texts: pa.Array, items: pa.Array) -> pa.Array:
    out = [
        extend_hits(t.as_py().encode(), [(x["id"], (x["text"] or "").encode()) for x in found.as_py()])
        for t, found in zip(texts, items)
    ]
    return pa.array([{"n_hit": n, "items": names} for n, names in out], pa.struct([("n_hit", pa.int64()), ("items", pa.list_(pa.string()))]))


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """One row per document: its key, ``n_words``, ``n_hit`` and ``items``, the sorted ids of matched items.

    A null text has no words. An item without words matches nothing; one without an id
    gives hits but no id. Texts that repeat are extended once. Only documents that share a
    fingerprint with an item are kept with their text and shuffled.
    """
    items = benchmark.select(F.col(item).cast("string").alias("id"), F.col(text).alias("text")).distinct()
    prints = items.select("id", "text", F.arrow_udf(_item_prints, _PRINTS)("text").alias("x")).select("id", "text", "x.n_words", F.explode("x.fps").alias("fp"))
    prints = written(prints, "item-fingerprints")
    packed = membership.build(prints, "fp")
    short = sorted(r[0] for r in prints.where(F.col("n_words") < WINDOW).select("n_words").distinct().collect())

    scan = _document_prints(packed, short)
    seen = docs.select(F.col(key), F.col(text).alias("text"), scan(F.col(text)).alias("x"))
    suspect = F.size("x.fps") > 0
    seen = written(
        seen.select(key, "x.n_words", F.array_distinct("x.fps").alias("fps"), F.when(suspect, F.col("text")).alias("text"), F.when(suspect, F.sha2(F.col("text").cast("binary"), 256)).alias("digest")),
        "document-fingerprints",
    )
    suspects = seen.where("digest is not null")
    texts = suspects.groupBy("digest").agg(F.first("text").alias("text"), F.first("fps").alias("fps"))
    pairs = texts.select("digest", F.explode("fps").alias("fp")).join(prints.select("fp", "id", F.col("text").alias("item_text")), "fp")
    matched = pairs.groupBy("digest").agg(F.collect_set(F.struct("id", F.col("item_text").alias("text"))).alias("candidates"))
    verdicts = texts.join(matched, "digest").select("digest", F.arrow_udf(_extended, _HITS)("text", "candidates").alias("x"))
    none = F.array().cast("array<string>")
    return suspects.join(verdicts, "digest", "left").select(
        key, "n_words", F.coalesce("x.n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("x.items", none).alias("items")
    ).union(seen.where("digest is null").select(key, "n_words", F.lit(0).cast("long"), none))


def is_contaminated(n_hit, n_words):
    """A document is contaminated when at least a twentieth of its words are hits."""
    return (n_hit > 0) & (20 * n_hit >= n_words)

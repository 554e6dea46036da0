"""Removal of repeated passages with a logarithmic family of sparse suffix indexes.

A string of LENGTH bytes is found through one suffix inside it: the one whose first GRAM
bytes have the least hash. Equal strings choose the same suffix, so an index needs one
entry per chosen suffix, about one for every 85 bytes, and no string is missed. An entry
stands for the run of strings that chose it and holds the hash of the passage they cover.

Entries come in batches. A batch is sorted by the hashes of its suffixes, scanned against
all levels for suffixes in common, and merged with levels of its size, so each entry is
rewritten once per doubling of the index. Equal suffixes meet by hash; text order is not
needed. There are at most BATCHES batches, so the work stays in proportion to the corpus.
Where entries share a suffix but not the whole passage, they are split into blocks of
strings, and what is still open then into single strings.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm import membership
from ferry.llm.blocks import BYTE_VALUES, mixed, span_hashes, text_blocks
from ferry.llm.storage import join_common_first, written

LENGTH = 200
GRAM = 32
#: Bytes of text whose suffixes are sorted at once, while that makes no more than BATCHES batches.
BATCH_BYTES = 4 << 30
BATCHES = 16
#: Strings per block where entries are split.
SPLITS = (16, 1)
_RUN = "start:int,strings:int,at:int,suffix:long,passage:long"
_PASSAGES = f"struct<n_bytes:long,sha256:string,entries:array<struct<{_RUN}>>>"
_PLACE = ("a", "b", "start", "strings", "at")


def chosen_suffixes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per run of strings that choose one suffix: first string, how many, suffix, and the hashes of suffix and passage."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    values = BYTE_VALUES[data]
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(values, at, at + GRAM)
    # The upper half of a hash decides, and then the place, so that the first of equal ones is chosen.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width, span = 1, LENGTH - GRAM + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    ends = np.repeat(bounds[1:], np.diff(bounds))[: len(least)]
    strings = np.flatnonzero(np.arange(len(least)) + LENGTH <= ends)
    chosen = (least[strings] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (np.diff(strings) > 1)])[: len(strings)])
    counts = np.diff(np.append(new, len(strings)))
    starts = strings[new]
    return starts, counts, chosen[new], grams[chosen[new]], span_hashes(values, starts, starts + counts + LENGTH - 1)


def _entries(texts: pa.Array) -> pa.Array:
    sizes, digests, counts, parts = [], [], [], []
    for data, bounds in text_blocks(texts):
        starts, strings, at, suffixes, passages = chosen_suffixes(data, bounds)
        text = np.searchsorted(bounds, starts, "right") - 1
        parts.append((starts - bounds[text], strings, at - starts, suffixes.view(np.int64), passages.view(np.int64)))
        counts.append(np.bincount(text, minlength=len(bounds) - 1))
        sizes.append(np.diff(bounds))
        digests += [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])]
    columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5
    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
    entries = pa.StructArray.from_arrays([pa.array(c).cast(k) for c, k in zip(columns, kinds)], ["start", "strings", "at", "suffix", "passage"])
    ends = np.concatenate([[0], *counts]).cumsum()
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)
    return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *sizes])), pa.array(digests, pa.string()), lists], ["n_bytes", "sha256", "entries"])


class SuffixLevels:
    """Indexes of doubling size: rows ``suffix``, ``passage`` and their number of places ``n``, in the order of suffix hashes."""

    def __init__(self) -> None:
        self.levels: list[DataFrame | None] = []
        self.shared: list[DataFrame] = []

    @staticmethod
    def _sorted(rows: DataFrame) -> DataFrame:
        sums = rows.groupBy("suffix", "passage").agg(F.sum("n").alias("n"))
        return written(sums.sortWithinPartitions("suffix", "passage"), "suffixes")

    def add(self, entries: DataFrame) -> None:
        """Index a batch of ``suffix`` and ``passage``, and note the suffixes that it has twice or shares with a level.

        Suffixes are compared once each, so one that is everywhere costs no more than others.
        """
        run = self._sorted(entries.select("suffix", "passage", F.lit(1).cast("long").alias("n")))
        own = run.groupBy("suffix").agg(F.sum("n").alias("n"), F.count("*").alias("passages"))
        levels = [level.select("suffix") for level in self.levels if level is not None]
        twice = F.col("n") > 1
        if levels:
            own = own.join(reduce(DataFrame.union, levels).distinct().withColumn("known", F.lit(True)), "suffix", "left")
            twice |= F.col("known").isNotNull()
        self.shared.append(written(own.where(twice).select("suffix", "passages"), "shared"))
        size = 0
        while size < len(self.levels) and self.levels[size] is not None:
            run, self.levels[size] = self._sorted(run.union(self.levels[size])), None
            size += 1
        self.levels += [None] * (size + 1 - len(self.levels))
        self.levels[size] = run

    def repeats(self) -> DataFrame:
        """All passages with a shared suffix: ``suffix``, ``passage`` and their number of places ``n``."""
        rows = reduce(DataFrame.union, [level for level in self.levels if level is not None])
        shared = written(reduce(DataFrame.union, self.shared).groupBy("suffix").agg(F.sum("passages").alias("passages")), "shared")
        rows = join_common_first(rows, shared, "suffix", "passages")
        return written(rows.groupBy("suffix", "passage").agg(F.sum("n").alias("n")), "repeats")


def _open(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """One place of each passage that may share some strings with others of its suffix, but not all."""
    kinds = counts.groupBy("suffix").agg(F.count("*").alias("several"), F.min("n").alias("least")).where("several > 1 and least = 1")
    kinds = written(kinds.drop("least"), "kinds")
    firsts = join_common_first(rows, kinds, "suffix", "several").groupBy("suffix", "passage").agg(F.min(F.struct(*_PLACE, "n")).alias("x"))
    return firsts.select("suffix", "x.*")


def _split(size: int):
    """A function that splits runs into blocks of strings, numbered by their distance to the suffix.

    A block's new suffix is the hash of what all of its strings have in common, so blocks
    with different ones share no string; its passage is what they cover together.
    """

    def blocks(texts: pa.Array, runs: pa.Array) -> pa.Array:
        ends, flat = runs.offsets.to_numpy() - runs.offsets[0].as_py(), runs.flatten()
        start, strings, at, suffix, n = (flat.field(c).to_numpy() for c in ("start", "strings", "at", "suffix", "n"))
        out, counts, row = [], [np.zeros(1, np.int64)], 0
        for data, bounds in text_blocks(texts):
            own = slice(ends[row], ends[row + len(bounds) - 1])
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(ends[row : row + len(bounds)]))
            row += len(bounds) - 1
            low, high = (at[own] - strings[own] + 1) // size, at[own] // size
            block = high - low + 1
            r = np.repeat(np.arange(len(block)), block)
            number = low[r] + np.arange(len(r)) - np.repeat(np.cumsum(block) - block, block)
            far, near = np.minimum(at[own][r], number * size + size - 1), np.maximum((at[own] - strings[own] + 1)[r], number * size)
            place = start[own][r] + at[own][r]
            pivot, begin, end = place + bounds[text[r]], bounds[text[r]], bounds[text[r] + 1]
            values = BYTE_VALUES[data]
            common = span_hashes(values, pivot - number * size, pivot - number * size - size + 1 + LENGTH)
            left, right = np.maximum(begin, pivot - number * size - size + 1), np.minimum(end, pivot - number * size + LENGTH)
            covered = mixed(span_hashes(values, left, right) + (pivot - left).astype(np.uint64))
            key = mixed(common * np.uint64(3) + suffix[own][r].view(np.uint64) + number.astype(np.uint64))
            out.append((place - far, far - near + 1, far, key.view(np.int64), covered.view(np.int64), n[own][r]))
            counts.append(np.bincount(text[r], minlength=len(bounds) - 1))
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        columns = [pa.array(np.concatenate(c)).cast(k) for c, k in zip(zip(*out), kinds)] if out else [pa.array([], k) for k in kinds]
        rows = pa.StructArray.from_arrays(columns, ["start", "strings", "at", "suffix", "passage", "n"])
        return pa.ListArray.from_arrays(pa.array(np.concatenate(counts).cumsum(), pa.int32()), rows)

    return F.arrow_udf(blocks, f"array<struct<{_RUN},n:long>>")


def cut(text: bytes, starts: np.ndarray, strings: np.ndarray) -> tuple[int, int, bytes]:
    """Bytes removed, maximal removed spans and the bytes kept, given runs of repeated strings."""
    edge = np.zeros(len(text) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + strings + LENGTH - 1, -1)
    gone = np.cumsum(edge[:-1]) > 0
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if len(gone) else 0
    return int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()


def _cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
    ends, flat = runs.offsets.to_numpy() - runs.offsets[0].as_py(), runs.flatten()
    starts, strings = flat.field("start").to_numpy(), flat.field("strings").to_numpy()
    found = [cut((t.as_py() or "").encode(), starts[a:b], strings[a:b]) for t, a, b in zip(texts, ends[:-1], ends[1:])]
    kind = pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    return pa.array([dict(zip(("n_removed", "n_spans", "kept"), x)) for x in found], kind)


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """One row per document: its key, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``.

    A byte goes if a string of LENGTH bytes over it also starts anywhere else, in the same
    document or another; overlapping places count. ``kept`` holds the remaining bytes, which
    may not be valid UTF-8, or is null where nothing was removed. A null text is empty.
    Texts are told apart by key and hash, so null and repeated keys do no harm: rows that
    are equal in both get the same result, as each of them repeats the other. A text is
    worked on whole, which takes some 50 bytes of memory for each of its own.
    """
    texts = docs.select(F.col(key), F.col(text).alias("text"), F.coalesce(F.hash(key), F.lit(0)).alias("a"), F.xxhash64(text, key).alias("b"))
    seen = texts.select(key, "a", "b", F.arrow_udf(_entries, _PASSAGES)("text").alias("x"))
    # Each task's rows belong to one part, so that a batch skips the files of all others.
    part = F.pmod(F.spark_partition_id(), F.lit(BATCHES))
    seen = written(seen.select(key, "a", "b", "x.*", part.alias("part")), "passages")
    batches = min(BATCHES, max(1, -(-(seen.agg(F.sum("n_bytes")).first()[0] or 0) // batch_bytes)))
    index = SuffixLevels()
    for i in range(batches):
        index.add(seen.where(F.col("part").isin(list(range(i, BATCHES, batches)))).select(F.inline("entries")))
    entries = seen.select("a", "b", F.inline("entries"))
    repeats = index.repeats()
    places = written(entries.join(repeats, ["suffix", "passage"]), "places")
    runs, left = places.where("n > 1"), _open(places, repeats)
    for size in SPLITS:
        left = written(left.groupBy("a", "b").agg(F.collect_list(F.struct("suffix", "start", "strings", "at", "n")).alias("runs")), "open")
        blocks = _with_texts(texts, left).select("a", "b", _split(size)("text", "runs").alias("x"))
        blocks = written(blocks.select("a", "b", F.inline("x")), "blocks")
        counts = written(blocks.groupBy("suffix", "passage").agg(F.sum("n").alias("n")), "counts")
        found = blocks.where("n = 1").drop("n").join(counts.where("n > 1"), ["suffix", "passage"])
        runs = runs.unionByName(found)
        left = _open(blocks.drop("n").join(counts, ["suffix", "passage"]), counts)
    runs = runs.select("a", "b", "start", "strings")
    runs = written(runs.groupBy("a", "b").agg(F.collect_set(F.struct("start", "strings")).alias("runs")), "removed")
    result = _with_texts(texts, runs).select("a", "b", F.arrow_udf(_cut, "struct<n_removed:long,n_spans:long,kept:binary>")("text", "runs").alias("x"))
    result = result.select("a", "b", "x.*", F.sha2("x.kept", 256).alias("kept_sha256")).dropDuplicates(["a", "b"])
    none = F.lit(0).cast("long")
    return seen.drop("entries", "part").join(result, ["a", "b"], "left").select(
        key, "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"), "kept",
    )


def _with_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``wanted`` with their texts; a filter keeps most other texts out of the shuffle."""
    held = membership.build(wanted, "b")
    return texts.where(membership.may_hold(held, F.col("b"))).select("a", "b", "text").join(wanted, ["a", "b"])

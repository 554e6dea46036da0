"""Alignment of the tokens that two tokenizers make of the same texts.

Both token sequences of a text end where the text ends, so the byte offsets at which
tokens of both end cut them into groups. Most groups hold one token of each side. While
they do, the two arrays of token ends are equal at a constant shift of the index: slices
of doubling width are compared at that shift, and the whole stretch is jumped at once.
Where the arrays part, the group is resolved token by token, and the shift is updated.

Tokens whose bytes overlap are linked. How often each pair of ids is linked in the whole
corpus tells how well the vocabularies correspond.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ferry.llm.pieces import MARKER, ChunkTable, read_model
from ferry.llm.storage import written

#: How byte-level tokenizers split texts before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANK = 50_000
_BLANK = re.compile(rf"\s{{{LONG_BLANK}}}")
#: Texts that are aligned, and handed back, at once.
ROWS = 100
#: At most this many of the commonest id pairs go to all tasks; the others are joined.
COMMON_PAIRS = 1_000_000
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
_ALIGNED = "struct<n_a:long,n_b:long,n_groups:long,groups:string,links:array<long>>"


def read_byte_tokenizer(path: str | None = None) -> str:
    """The JSON of a byte-level tokenizer, which goes to the executors; by default the 50k one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable Latin-1 as it is, the rest from 256 on."""
    plain = {b for low, high in ((33, 126), (161, 172), (174, 255)) for b in range(low, high + 1)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level tokenizer from its JSON. Its tokens always give the text back byte for byte."""

    def __init__(self, source: str):
        self.source, alphabet, read = source, byte_alphabet(), json.loads(source)
        added = {t["content"]: t["id"] for t in read["added_tokens"]}
        ids = {t: i for t, i in read["model"]["vocab"].items() if t not in added}
        ranks = {bytes(alphabet[c] for c in t): i for t, i in ids.items()}
        merges = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in read["model"]["merges"]]
        if merges != sorted(merges):
            raise ValueError("the tokenizer's ids are not in the order of its merges")
        self.fast = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = [b""] * (max([*ids.values(), *added.values()]) + 1)
        for token, i in ranks.items():
            self.token_bytes[i] = token

    @cached_property
    def plain(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.source)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if len(text) > LONG_BLANK and _BLANK.search(text):  # too long a run for the fast encoder's pattern
            return self.plain.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


_byte_tokenizer = lru_cache(maxsize=2)(ByteTokenizer)


def _piece_bytes(table: ChunkTable) -> list[bytes]:
    p = table.processor
    pieces = [p.id_to_piece(i) for i in range(p.get_piece_size())]
    return [bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(x)) else x.replace(MARKER, " ").encode() for x in pieces]


def align_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut two rising sequences of offsets with the same last one into groups at their common offsets.

    Returns the groups (columns: tokens of a, tokens of b) and the indexes in a and b of
    all pairs of tokens that overlap.
    """
    # Ends that differ keep a slice that runs past the last token from being equal.
    a, b = np.append(a_ends, -1).astype(np.int64), np.append(b_ends, -2).astype(np.int64)
    one, two, x, y = a.tobytes(), b.tobytes(), a.tolist(), b.tolist()
    i = j = 0
    last, parts = len(a_ends), []
    while i < last:
        start, width = i, 8
        if x[i] == y[j]:
            # The arrays are equal at the shift j - i for as long as groups are one to one.
            u, v = 8 * i + 8, 8 * j + 8
            while one[u : u + width] == two[v : v + width]:
                u, v, width = u + width, v + width, 2 * width
            while width > 8:
                width //= 2
                if one[u : u + width] == two[v : v + width]:
                    u, v = u + width, v + width
            i, j = u // 8, v // 8
        p, q = x[i], y[j]
        parts += (start, i, j)
        if i < last:
            while p != q:
                if p < q:
                    i += 1
                    p = x[i]
                else:
                    j += 1
                    q = y[j]
            i, j = i + 1, j + 1
        parts += (i, j)
    # One row per stretch: its start, where it ends in a and b, and where the group after it ends.
    start, i, j, i_end, j_end = np.array(parts, np.int64).reshape(-1, 5).T
    sizes = np.stack([i_end - i, j_end - j], axis=1)[i < last]
    left = _ranges(start, i)
    shift = np.repeat(j - i, i - start)
    groups = np.ones((len(left) + len(sizes), 2), np.int64)
    groups[np.cumsum(i - start)[: len(sizes)] + np.arange(len(sizes))] = sizes
    # In the other groups, every stretch of bytes between two ends belongs to one pair.
    ends = np.union1d(a[_ranges(i, i_end)], b[_ranges(j, j_end)])
    return groups, np.concatenate([left, np.searchsorted(a_ends, ends)]), np.concatenate([left + shift, np.searchsorted(b_ends, ends)])


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end, in a row."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Aligner:
    """Aligns texts, keeping a table of the chunks that the SentencePiece model has segmented."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        self.a, self.b = _byte_tokenizer(byte_tokenizer), ChunkTable(piece_model)
        self.a_bytes, self.b_bytes = self.a.token_bytes, _piece_bytes(self.b)
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x], np.int64) for x in (self.a_bytes, self.b_bytes))
        # An id's text with what follows it: within its side of a group, and at the side's end.
        self.a_text = [f"{i}," for i in range(len(self.a_bytes))] + [f"{i}|" for i in range(len(self.a_bytes))]
        self.b_text = [f"{i}," for i in range(len(self.b_bytes))] + [f"{i};" for i in range(len(self.b_bytes))]

    def _encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both encodings of every text; none for a text that is empty or doesn't come back byte for byte."""
        flat, ends = self.b.encode(texts)
        a = [self.a.encode(f" {t}") for t in texts]
        b = [flat[s:e].tolist() for s, e in zip(ends[:-1], ends[1:])]
        for i, t in enumerate(texts):
            if not t or b"".join(map(self.b_bytes.__getitem__, b[i])) != f" {t}".encode():
                a[i] = b[i] = []
        return a, b

    def align(self, texts: list[str]) -> pa.Array:
        """One struct per text: tokens of both sides, groups, the groups as text, and the linked id pairs."""
        a, b = self._encode(texts)
        a_ids, b_ids = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        a_bounds, b_bounds = (np.cumsum([0, *map(len, x)]) for x in (a, b))
        # All texts in a row are one alignment, as both sides end with each text.
        groups, left, right = align_ends(np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids]))
        order = np.argsort(left + right, kind="stable")
        left, links = left[order], (a_ids[left] << 32 | b_ids[right])[order]
        link_bounds = np.searchsorted(left, a_bounds)
        a_ends, b_ends = np.cumsum(groups[:, 0]), np.cumsum(groups[:, 1])
        group_bounds = np.searchsorted(a_ends, a_bounds, "right")
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(a_bounds)), pa.array(np.diff(b_bounds)), pa.array(np.diff(group_bounds)),
                pa.array(self._texts(a_ids, b_ids, a_ends, b_ends, group_bounds), pa.string()),
                pa.ListArray.from_arrays(pa.array(link_bounds, pa.int32()), pa.array(links)),
            ],
            ["n_a", "n_b", "n_groups", "groups", "links"],
        )

    def _texts(self, a_ids: np.ndarray, b_ids: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Each text's groups, such as ``1,2|7;3|8,9``."""
        last_a, last_b = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
        last_a[a_ends - 1], last_b[b_ends - 1] = len(self.a_sizes), len(self.b_sizes)
        # Tokens of group g come after all of earlier groups; its a side comes first.
        sizes_a, sizes_b = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
        parts = np.empty(len(a_ids) + len(b_ids), object)
        parts[np.arange(len(a_ids)) + np.repeat(b_ends - sizes_b, sizes_a)] = list(map(self.a_text.__getitem__, (a_ids + last_a).tolist()))
        parts[np.arange(len(b_ids)) + np.repeat(a_ends, sizes_b)] = list(map(self.b_text.__getitem__, (b_ids + last_b).tolist()))
        ends = np.concatenate([[0], a_ends + b_ends])[bounds]
        return ["".join(parts[s:e].tolist())[:-1] for s, e in zip(ends[:-1], ends[1:])]


def align(text: Column, byte_tokenizer: str, piece_model: bytes) -> Column:
    """``struct<n_a, n_b, n_groups, groups, links>`` of a text under a byte-level tokenizer and a SentencePiece model.

    The byte-level tokenizer reads the text after a space, which the other model adds
    itself. ``groups`` is text (``1,2|7;3|8,9``: ids of both sides), and ``links`` holds
    the id pair of every two tokens that overlap, the first id in the upper 32 bits. A
    text that is null, empty or not given back byte for byte by both has no tokens.
    """

    @F.arrow_udf(_ALIGNED)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(byte_tokenizer, piece_model)
        for texts in batches:
            for i in range(0, len(texts), ROWS):
                yield aligner.align([t.as_py() or "" for t in texts[i : i + ROWS]])

    return aligned(text)


def _score_common(links: Column, pairs: pa.Table) -> Column:
    """Sums over the links among the given pairs, and the links that are not among them."""
    order = np.argsort(pairs["link"].to_numpy())
    known, counts, best = (pairs[c].to_numpy()[order] for c in ("link", "count", "best"))

    @F.arrow_udf("struct<n_best:long,count_sum:long,rest:array<long>>")
    def scored(lists: pa.Array) -> pa.Array:
        flat, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        distinct, which = np.unique(flat, return_inverse=True)
        at = np.minimum(np.searchsorted(known, distinct), max(len(known) - 1, 0))
        found = known[at] == distinct if len(known) else np.zeros(len(distinct), bool)
        value, top = (np.where(found, x[at], 0) if len(known) else np.zeros(len(distinct), np.int64) for x in (counts, best))
        sums = [np.concatenate([[0], np.cumsum(x[which])]) for x in (top.astype(np.int64), value)]
        kept = np.concatenate([[0], np.cumsum(~found[which])])[ends]
        rest = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), pa.array(flat[~found[which]]))
        return pa.StructArray.from_arrays([*(pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums), rest], ["n_best", "count_sum", "rest"])

    return scored(links)


def link_statistics(rows: DataFrame, links: str = "links", common: int = COMMON_PAIRS) -> DataFrame:
    """The rows with ``n_links``, ``n_best`` and ``count_sum`` in place of their links.

    A pair's count is its number of links in all rows. ``n_best`` counts the links whose
    pair has the highest count of its second id, ties included; ``count_sum`` adds up the
    counts. A pair with a ``common``-th of all links or more is looked up in every task:
    there are at most ``common`` such pairs. All rarer ones are joined, so no key is hot.
    """
    rows = written(rows.withColumn("_row", F.monotonically_increasing_id()), "linked")
    counts = rows.select(F.explode(links).alias("link")).groupBy("link").agg(F.count("*").alias("count"))
    counts = written(counts.withColumn("second", F.col("link").bitwiseAND(F.lit(0xFFFFFFFF))), "pairs")
    tops = counts.groupBy("second").agg(F.max("count").alias("top"))
    pairs = counts.join(tops, "second").select("link", "count", (F.col("count") == F.col("top")).alias("best"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    is_common = F.col("count") * F.lit(common).cast("decimal(20)") >= total
    scored = rows.select("*", _score_common(F.col(links), pairs.where(is_common).toArrow()).alias("_s"), F.size(links).cast("long").alias("n_links"))
    scored = written(scored.drop(links), "scored")
    rare = scored.select("_row", F.explode("_s.rest").alias("link")).join(pairs.where(~is_common), "link")
    rare = rare.groupBy("_row").agg(F.count_if("best").alias("_best"), F.sum("count").alias("_sum"))
    total_of = [(F.col(f"_s.{a}") + F.coalesce(b, F.lit(0))).alias(a) for a, b in (("n_best", "_best"), ("count_sum", "_sum"))]
    kept = [c for c in rows.columns if c not in (links, "_row")]
    return scored.join(rare, "_row", "left").select(*kept, "n_links", *total_of)


def align_documents(docs: DataFrame, byte_tokenizer: str | None = None, piece_model: bytes | None = None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document: its key, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and the statistics of its links."""
    found = docs.select(key, align(F.col(text), byte_tokenizer or read_byte_tokenizer(), piece_model or read_model()).alias("x"))
    digest = F.when(F.col("x.n_a") > 0, F.sha2(F.col("x.groups").cast("binary"), 256)).otherwise("")
    return link_statistics(found.select(key, "x.n_a", "x.n_b", "x.n_groups", digest.alias("groups_sha256"), "x.links"))

"""SentencePiece encoding and decoding with a table of distinct chunks.

Where no piece of a model holds a white space marker after another character, a text
falls into chunks of markers and the characters up to the next marker, and no merge
crosses them. Every distinct chunk is segmented once and the ids are joined back by
position. The table belongs to a task: sharing it between tasks would mean to shuffle
an entry for every chunk of every partition, which costs more than segmenting it again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARKER = "▁"
_CHUNK = re.compile(" +[^ ]*")
#: Chunks that a task keeps; past that, it starts a new table.
TABLE_SIZE = 200_000
#: Texts that are worked on, and handed back, at once.
ROWS = 250


def read_model(path: str | None = None) -> bytes:
    """The model's bytes, which go to the executors; by default the 32k model in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def check_chunks(model: bytes) -> None:
    """Raise if a piece could cross two chunks, or if the model doesn't mark a text's start."""
    p = _processor(model)
    if p.encode("a b", out_type=str)[0][0] != MARKER or "".join(p.encode(" a  b", out_type=str)) != f"{MARKER * 2}a{MARKER * 2}b":
        raise ValueError("the model changes white space")
    crossing = re.compile(f"[^{MARKER}]{MARKER}")
    if any(crossing.search(p.id_to_piece(i)) for i in range(p.get_piece_size())):
        raise ValueError("pieces of the model cross white space markers")


class ChunkTable:
    """Ids of the distinct chunks met so far."""

    def __init__(self, model: bytes, size: int = TABLE_SIZE):
        self.processor, self.size = _processor(model), size
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, chunks: set[str]) -> None:
        """Segment chunks that the table lacks."""
        new = [c for c in chunks if c not in self.index]
        # The library puts a marker before a text, which stands for a chunk's first space.
        found = self.processor.encode([c[1:] for c in new], num_threads=1)
        found = [ids or [self.processor.piece_to_id(MARKER)] for ids in found]
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids], np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin and end."""
        if len(self.index) > self.size:
            self.clear()
        split = [_CHUNK.findall(" " + t.replace(MARKER, " ")) if t else [] for t in texts]
        self.learn({c for chunks in split for c in chunks})
        at = np.array([i for chunks in split for i in map(self.index.__getitem__, chunks)], np.int64)
        sizes = self.ends[at + 1] - self.ends[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.ends[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.cumsum([0, *map(len, split)])]


def encode(text: Column, model: bytes, table_size: int = TABLE_SIZE) -> Column:
    """The ids of a text, as the library gives them without begin and end ids; none for a null or empty text."""
    check_chunks(model)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = ChunkTable(model, table_size)
        for texts in batches:
            for i in range(0, len(texts), ROWS):
                flat, ends = table.encode([t.as_py() or "" for t in texts[i : i + ROWS]])
                yield pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))

    return ids(text)


def encode_checked(text: Column, model: bytes, table_size: int = TABLE_SIZE) -> Column:
    """``struct<ids, intact>``: the ids of a text, and whether they decode to it (null: to an empty one)."""
    check_chunks(model)

    @F.arrow_udf("struct<ids:array<int>,intact:boolean>")
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = ChunkTable(model, table_size)
        for texts in batches:
            for i in range(0, len(texts), ROWS):
                part = [t.as_py() or "" for t in texts[i : i + ROWS]]
                flat, ends = table.encode(part)
                intact = [table.processor.decode(flat[a:b].tolist()) == t for t, a, b in zip(part, ends[:-1], ends[1:])]
                ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))
                yield pa.StructArray.from_arrays([ids, pa.array(intact, pa.bool_())], ["ids", "intact"])

    return checked(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text that the library makes of a list of ids; empty for null."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        p = _processor(model)
        for lists in batches:
            flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            for i in range(0, len(lists), ROWS):
                part = ends[i : i + ROWS + 1]
                yield pa.array([p.decode(flat[a:b].tolist()) for a, b in zip(part[:-1], part[1:])], pa.string())

    return text(F.coalesce(ids, F.array().cast("array<int>")))

"""SimHash near-duplicates by covering locality-sensitive hashing.

A fingerprint holds, per bit, the majority over the hashes of a text's word shingles.
Two fingerprints that differ in at most ``radius`` bits agree on all bits of at least
one mask of a covering family, so equal masked values find every such pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.components import components
from ferry.llm.storage import written

HASH_SEED = 42
#: Distinct fingerprints of a bucket that are compared directly; larger buckets are split by further bits.
DIRECT = 512


def text_fingerprint(text: bytes, words: int) -> bytes:
    """The 8 fingerprint bytes, most significant first; all zero for a text without a word."""
    found = text.lower().split()
    if not found:
        return bytes(8)
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(found) - words + 1)
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], HASH_SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > n).tobytes()


def fingerprint(text: Column, words: int = 4) -> Column:
    """The 64-bit fingerprint of a text as a signed long; a null text counts as empty.

    Words are runs without ASCII white space, A-Z in lower case; shingles of ``words``
    words, repeats included, are hashed with XXH64. A shorter text is one shingle.
    """

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = b"".join(text_fingerprint((t.as_py() or "").encode(), words) for t in texts)
        return pa.array(np.frombuffer(found, ">i8").astype(np.int64))

    return of(text)


def covering_masks(free: int, radius: int) -> list[int]:
    """Masks over the bits set in ``free``; any ``radius`` of those bits are all zero in one of them.

    Bit i carries a vector of radius + 1 bits and each non-zero vector v gives a mask: the
    bits whose vector has an odd overlap with v. Radius vectors never span the whole
    space, so some v overlaps evenly with all of them. The masks keep half of the bits each.
    Single-bit vectors are dealt first, so that no mask is empty if there are over radius bits.
    """
    size = (1 << (radius + 1)) - 1
    vectors = sorted(range(1, size + 1), key=int.bit_count)
    bits = [i for i in range(64) if free >> i & 1]
    return [
        sum(1 << i for k, i in enumerate(bits) if (vectors[k % size] & v).bit_count() % 2) for v in range(1, size + 1)
    ]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def bucket_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within the radius that connect whatever all such pairs of the bucket connect."""
    links, rest = [], members
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= radius
            if near.any():
                found = rest[near]
                links += [(int(at), x) for x in found.tolist()]
                queue += list(found)
                rest = rest[~near]
    return links


def near_links(prints: DataFrame, radius: int = 4, direct: int = DIRECT) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within the radius.

    ``prints`` has one column ``fp`` of distinct fingerprints. Members of a bucket agree
    on all bits of its mask. A bucket of more than ``direct`` members is split by covering
    masks over its other bits; since every split halves those, a bucket cannot stay large
    (f free bits allow at most 2 ** f members).
    """
    spark, direct = prints.sparkSession, max(direct, 1 << radius)

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def linked(buckets: pa.Array) -> pa.Array:
        found = [bucket_links(np.array(x.as_py(), np.int64), radius) for x in buckets]
        ends = np.cumsum([0, *map(len, found)])
        flat = np.array([p for links in found for p in links], np.int64).reshape(-1, 2)
        pairs = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["a", "b"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)

    masks = covering_masks((1 << 64) - 1, radius)
    members = prints.select("fp", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    out = None
    while True:
        members = members.withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = written(members.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
        shared = members.join(sizes, ["mask", "key"])
        buckets = shared.where(F.col("n") <= direct).groupBy("mask", "key").agg(F.collect_list("fp").alias("fps"))
        links = buckets.select(F.explode(linked("fps")).alias("x")).select("x.a", "x.b").distinct()
        out = links if out is None else out.union(links)
        free = [r[0] for r in sizes.where(F.col("n") > direct).select("mask").distinct().collect()]
        if not free:
            return out
        finer = [(m, _signed((m | s) & ((1 << 64) - 1))) for m in free for s in covering_masks(~m & ((1 << 64) - 1), radius)]
        finer = spark.createDataFrame(finer, "mask long, finer long")
        large = shared.where(F.col("n") > direct).select("fp", "mask")
        members = written(large.join(finer, "mask").select("fp", F.col("finer").alias("mask")).distinct(), "members")


def near_duplicates(docs: DataFrame, radius: int = 4, words: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its key, ``fp`` and ``component_id``, the least key it is linked to.

    Links join documents whose fingerprints differ in at most ``radius`` bits, directly or
    over others. Null and empty texts share the fingerprint zero. Repeated rows give one
    row each; a null key never names a component unless all its members' keys are null.
    """
    prints = written(docs.select(F.col(key).alias("id"), fingerprint(F.col(text), words).alias("fp")), "fingerprints")
    firsts = written(prints.groupBy("fp").agg(F.min("id").alias("first")), "classes")
    groups = components(near_links(firsts.select("fp"), radius))
    named = groups.join(firsts, groups.node == firsts.fp).groupBy("component").agg(F.min("first").alias("least"))
    renamed = groups.join(named, "component").select(F.col("node").alias("fp"), "least")
    classes = firsts.join(renamed, "fp", "left").select("fp", F.coalesce("least", "first").alias("component_id"))
    return prints.join(classes, "fp").select(F.col("id").alias(key), "fp", "component_id")

"""The slot map over several runs. All texts here are made up."""

import random
import zlib

import pytest

from ferry.llm import queries, sharding


def test_a_grown_table_with_one_more_shard_moves_few_rows(spark):
    draw, folder = random.Random(3), sharding.new_map_folder(spark, f"map-{random.random()}")
    rows = [(i, "x" * draw.randint(0, 400)) for i in range(6000)]
    first = {r.doc_id: r for r in sharding.shard_records(spark.createDataFrame(rows[:4000], "doc_id long, text string"), 4, folder, slots=512).collect()}
    grown = {r.doc_id: r for r in sharding.shard_records(spark.createDataFrame(rows, "doc_id long, text string"), 5, folder, slots=512).collect()}
    assert {r.map_version for r in first.values()} == {1} and {r.map_version for r in grown.values()} == {2}
    moved = sum(first[i].shard != grown[i].shard for i in first)
    assert moved < 0.35 * len(first)  # a fifth of all bytes must move to the new shard
    sizes = [sum(r.size for r in grown.values() if r.shard == s) for s in range(5)]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes)
    with pytest.raises(ValueError):
        sharding.shard_records(spark.createDataFrame(rows, "doc_id long, text string"), 3, folder, slots=512)


def test_query_places_every_row_once(spark, tmp_path):
    texts = ["one", "two", "one", None, "", "é" * 5000, *(f"text {i}" * (i % 7) for i in range(3000))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.byte_balanced_shards(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        assert (found[i].size, found[i].text_crc32) == (len(data) + 1, zlib.crc32(data))
    for shard in range(16):
        slots = sorted(r.slot for r in found.values() if r.shard == shard)
        assert slots == list(range(len(slots)))

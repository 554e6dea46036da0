"""Aligned tokens against a comparison of all token pairs. All texts here are made up."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from ferry.llm import alignment
from ferry.llm.pieces import read_model

SCHEMA = "doc_id long, text string, n_a string, count string, link long, links string, second int, _row int"


@pytest.fixture(scope="module")
def aligner():
    return alignment.Aligner(alignment.read_byte_tokenizer(), read_model())


def made_up(draw, n):
    odd = [*"ab 'sé▁\n\t\x1c\x85\xa0​!1２漢", "  ", "<|endoftext|>", " the", " house", "\r\n", "😀"]
    return "".join(draw.choice(odd) for _ in range(n))


def brute_force(aligner, text):
    """Tokens of both sides, groups and linked pairs, by comparing the byte ranges of all tokens."""
    a, b = aligner.a.plain.encode(f" {text}", add_special_tokens=False).ids, aligner.b.processor.encode(text)
    spans = []
    for ids, known in ((a, aligner.a_bytes), (b, aligner.b_bytes)):
        if not text or b"".join(known[i] for i in ids) != f" {text}".encode():
            return [], [], "", []
        ends = np.cumsum([len(known[i]) for i in ids]).tolist()
        spans.append(list(zip([0, *ends], ends, ids)))
    links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
    cuts = sorted({s[1] for s in spans[0]} & {s[1] for s in spans[1]})
    groups = ["|".join(",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in spans) for low, high in zip([0, *cuts], cuts)]
    return a, b, ";".join(groups), links


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    return [*(made_up(draw, draw.randint(1, 40)) for _ in range(60)), None, "", " ", "▁", "the house", "the house", "word " * 3000, " " * 60_000 + "end"]


def test_groups_and_links_equal_brute_force(aligner, texts):
    short = [t or "" for t in texts if len(t or "") < 1000]
    for text, found in zip(short, aligner.align(short).to_pylist()):
        a, b, groups, links = brute_force(aligner, text)
        assert (found["n_a"], found["n_b"], found["groups"]) == (len(a), len(b), groups)
        assert sorted(found["links"]) == sorted(x << 32 | y for x, y in links)


def test_long_runs_of_blanks_are_encoded_like_any_text(aligner):
    text = " " * 1_200_000 + "end"
    assert aligner.a.encode(text) == aligner.a.plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("common", [1, 1_000_000])
def test_statistics_cover_all_documents(spark, aligner, texts, common):
    """With few common pairs most are joined, and with many all are looked up; the result is the same."""
    rows = [(i, t, "x", "x", 1, "x", 1, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[64], (None, texts[0], *rows[0][2:])], SCHEMA)
    parts = docs.select("doc_id", alignment.align(docs.text, alignment.read_byte_tokenizer(), read_model()).alias("x"))
    found = alignment.link_statistics(parts.select("doc_id", "x.links", "x.groups"), common=common).collect()
    links = {t: aligner.align([t or ""]).to_pylist()[0]["links"] for t in {r.text for r in docs.collect()}}
    every = [(r.doc_id, links[r.text]) for r in docs.collect()]
    counts = Counter(x for _, own in every for x in own)
    tops = Counter()
    for x, n in counts.items():
        tops[x & 0xFFFFFFFF] = max(tops[x & 0xFFFFFFFF], n)
    wanted = [(str(k), len(own), sum(counts[x] == tops[x & 0xFFFFFFFF] for x in own), sum(counts[x] for x in own)) for k, own in every]
    assert sorted((str(r.doc_id), r.n_links, r.n_best, r.count_sum) for r in found) == sorted(wanted)


def test_documents_without_tokens_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "▁"), (4, "a")], "doc_id long, text string")
    found = {r.doc_id: r for r in alignment.align_documents(docs).collect()}
    assert all((found[i].n_a, found[i].n_links, found[i].groups_sha256) == (0, 0, "") for i in (1, 2, 3))
    a, b = alignment.Aligner(alignment.read_byte_tokenizer(), read_model())._encode(["a"])
    assert found[4].groups_sha256 == hashlib.sha256(f"{a[0][0]}|{b[0][0]}".encode()).hexdigest()
    assert alignment.align_documents(docs.where("false")).count() == 0

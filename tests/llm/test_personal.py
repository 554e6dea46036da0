"""Which spans the tagger adds, and which it leaves alone. All addresses and numbers here are made up."""

import hashlib
import random
import re
from collections import Counter

import pytest

from ferry.llm import personal, queries
from ferry.llm.tagger import Tagger

CLEAN = [
    "The war of 1914-1918 was long, see pages 1123-1187 of the book.", "Logged at 2026-03-11T22:00:05 by the server, again on 12.03.2026 at 10:30.",
    "The number 1234 5678 9012 3456 fails the test of a card.", "Orders 90215 to 90377 and 40153898609 came in 1998.",
]


def made_up_words(draw, n):
    return ["".join(draw.choice("aeiounrstlmdé") for _ in range(draw.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def tagger():
    draw, out = random.Random(5), Tagger(9)
    out.fit(*personal.labelled_windows([" ".join(made_up_words(draw, 80)) for _ in range(200)] + ["The words of a text stand here, in the book. " * 5] * 50), steps=personal.STEPS)
    return out


def test_precision_and_recall_of_every_kind(tagger):
    """On spans and words that the tagger was not trained on; spans that the base patterns find are not counted as added."""
    draw, made, hit, added, wrong = random.Random(71), Counter(), Counter(), Counter(), Counter()
    texts, wanted = [], []
    for _ in range(2000):
        words = made_up_words(draw, 20)
        what, kind = personal._made_up(draw)
        start = len(" ".join(words[:9])) + 1
        texts.append(" ".join([*words[:9], what, *words[9:]]))
        wanted.append((kind, start, start + len(what)))
    for (kind, start, end), spans in zip(wanted, personal.all_spans(texts, tagger)):
        made[kind] += 1
        hit[kind] += any(s[0] == kind and s[1] <= start + 1 and s[2] >= end - 1 for s in spans)
        for s in spans:
            if s[3]:
                added[s[0]] += 1
                wrong[s[0]] += s[0] != kind
    for kind in personal.KINDS:
        assert hit[kind] >= 0.9 * made[kind], (kind, hit[kind], made[kind])
        assert wrong[kind] <= 0.1 * added[kind], (kind, wrong[kind], added[kind])


def test_clean_text_stays_as_it_is(tagger):
    assert personal.all_spans(CLEAN, tagger) == [[]] * len(CLEAN)


def test_base_spans_of_a_table_equal_plain_patterns(spark, tmp_path):
    """The digests of the query, against the patterns as they are written down."""
    rows = [*CLEAN, None, "", "a.b@host.example.org, x@y.z@w.v", "1.2.3.4 and 1.2.3.4.5 and 300.1.1.1", "4111 1111 1111 1111, +49 (30) 123-4567 8",
            "+1 2", "4111-1111-1111-1112", "@a.b a@b", "é" * 300 + " 10.0.0.7"]
    spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    rules = {
        "email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
        "card": lambda s: 13 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0,
        "phone": lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15,
    }
    for r in queries.personal_data(spark, str(tmp_path)).collect():
        spans = [f"{k}:{m.start()}:{m.end()}" for k, p in patterns.items() for m in re.finditer(p, rows[r.doc_id] or "") if rules[k](m[0])]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), (rows[r.doc_id], spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s.startswith(k) for s in spans) for k in patterns)
        assert set(spans) <= set(r.spans.split(","))

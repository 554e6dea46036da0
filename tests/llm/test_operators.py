"""The corpus operators over small rows against brute force, laws and odd rows. All texts here are made up."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from ferry.llm import language, membership, passages, personal, pieces, quality, sharding, simhash, toxicity, winnowing
from ferry.llm.components import components
from ferry.llm.html import page_text
from ferry.llm.tagger import Tagger
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, score double, fp long, runs string"


def words(draw, n):
    return " ".join("".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    shared, long = words(draw, 90), words(draw, 6000)
    rows = [words(draw, 60) for _ in range(8)]
    rows += [rows[0], rows[0], rows[1].replace("a", "b", 1), f"{rows[2]} {shared}", f"{shared} {rows[3]}", f"x{shared[30:]}", "ab" * 400, long]
    return [*rows, None, "", "   ", "!!", "one two", "Tab\tand  two\n\nlines ", "▁ marker"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Unique ids, then a repeated row and a null id; the other columns clash with names the operators use."""
    rows = [(i, t, "en" if i % 2 else "fr", 0.5, 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[5], None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_equal_brute_force(docs, empty):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(b[i : i + 200] for _, b in rows for i in range(len(b) - 199))
    wanted = []
    for key, b in rows:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        wanted.append((str(key), len(b), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(b, np.uint8)[~gone].tobytes()).hexdigest()))
    for table, batch in ((docs, 1 << 30), (docs, 9000), (docs.repartition(20), 1)):
        found = passages.remove_repeats(table, batch_bytes=batch).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found) == sorted(wanted)
    assert passages.remove_repeats(empty).count() == 0


def test_filter_holds_all_members_and_grows_with_them(spark):
    hashes = spark.range(900_000).select(F.xxhash64("id").alias("h"))
    for members, size in ((hashes.limit(0), 1 << 19), (hashes.limit(1000), 1 << 19), (hashes, 1 << 20)):
        packed = membership.build(members, "h")
        assert len(packed) == size and members.where(~membership.may_hold(packed, F.col("h"))).count() == 0
        others = spark.range(20_000).select(F.xxhash64(F.lit("other"), "id").alias("h"))
        assert others.where(membership.may_hold(packed, F.col("h"))).count() < 3000


def test_models_do_not_depend_on_partitions(spark, docs):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).withColumn("toxic", F.col("doc_id") % 2)
    one, many = rows.coalesce(1).sortWithinPartitions("doc_id"), rows.repartition(7)
    assert np.array_equal(*(language.train(r).weights for r in (one, many)))
    a, b = (toxicity.train(r) for r in (one, many))
    assert a.bias == b.bias and np.array_equal(a.at, b.at) and np.array_equal(a.weights, b.weights)


def test_near_duplicates_equal_brute_force(docs, empty):
    found = simhash.near_duplicates(docs).collect()
    prints = {r.fp for r in found}
    groups = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 4 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for p in groups[a]:
                    groups[p] = groups[a]
    for r in found:
        assert r.component_id == min(x.doc_id for x in found if x.fp in groups[r.fp] and x.doc_id is not None)
    assert simhash.near_duplicates(empty).count() == 0


def test_large_buckets_lose_no_link(spark):
    draw = random.Random(1)
    prints = {sum(1 << draw.randrange(64) for _ in range(3)) % 2**63 for _ in range(400)} | {x << 20 for x in range(300)}
    rows = spark.createDataFrame([(p,) for p in prints], "fp long")

    def groups(links):
        parts = components(links).groupBy("component").agg(F.collect_set("node").alias("x")).collect()
        return {frozenset(r.x) for r in parts}

    every = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    wanted = groups(spark.createDataFrame(every, "a long, b long"))
    assert groups(simhash.near_links(rows, direct=20)) == groups(simhash.near_links(rows)) == wanted


def test_covering_masks_cover():
    draw, masks = random.Random(2), simhash.covering_masks(2**64 - 1, 4)
    for _ in range(2000):
        flipped = sum(1 << i for i in draw.sample(range(64), 4))
        assert any(flipped & m == 0 for m in masks)


def test_contamination_equals_brute_force(spark, texts, docs, empty):
    items = [("a", " ".join((texts[0]).split()[5:30])), ("b", "One two"), ("c", None), (None, texts[2]), ("d", "not there at all"), ("a2", "ab" * 400)]
    found = winnowing.contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert len(found) == docs.count()
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    for i, text in enumerate(texts):
        own = split((text or "").lower())
        hit, names = set(), set()
        for name, item in items:
            w = split((item or "").lower())
            for k in range(len(w) - min(13, len(w)) + 1 if w else 0):
                window = w[k : k + 13]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(name)
        assert (by_id[i].n_words, by_id[i].n_hit, by_id[i].items) == (len(own), len(hit), sorted(n for n in names if n))
    assert winnowing.contamination(empty, empty.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_language_on_held_out_rows(spark, docs, empty):
    draw = random.Random(8)
    forms = {"aa": ["thing", "the", "and", "over"], "bb": ["chose", "le", "et", "près"]}
    rows = [(i, " ".join(draw.choices(forms[lang], k=20)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    model = language.train(spark.createDataFrame(rows[:80], "doc_id long, text string, lang string"))
    rest = spark.createDataFrame([*rows[80:], (None, None, "und"), (1, "12 !", "und")], "doc_id long, text string, lang string")
    found = rest.select("lang", model.predict(F.col("text")).alias("x")).collect()
    assert all(r.lang == r.x.lang and 0 <= r.x.score <= 1 for r in found)
    assert {r.x.lang for r in docs.select(language.train(empty).predict(F.col("text")).alias("x")).collect()} == {"und"}


def test_rare_languages_are_learned_from_large_tables(spark):
    draw = random.Random(9)
    forms = {"aa": ["thing", "the", "and", "over"], "bb": ["chose", "le", "et", "près"]}
    rows = [(i, " ".join(draw.choices(forms[lang], k=12)), lang) for i, lang in enumerate(["aa"] * 12000 + ["bb"] * 20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = table.where("doc_id >= 11980").select("lang", language.train(table, sample=100).predict(F.col("text")).alias("x")).collect()
    assert len(found) == 40 and all(r.lang == r.x.lang and r.x.score >= 0.5 for r in found)


def test_toxicity_on_held_out_rows(spark, docs, empty):
    draw = random.Random(8)
    rows = [(i, f"{words(draw, 20)} {'vile' if i % 4 == 0 else 'kind'} {words(draw, 20)}", int(i % 4 == 0)) for i in range(400)]
    model = toxicity.train(spark.createDataFrame(rows[:300], "doc_id long, text string, toxic int"))
    found = spark.createDataFrame(rows[300:], "doc_id long, text string, toxic int").select("toxic", model.score(F.col("text")).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.toxic == 1) for r in found)
    assert all(0 <= r.s <= 1 for r in docs.select(model.score(F.col("text")).alias("s")).collect())
    toxicity.train(empty.withColumn("toxic", F.lit(1)))


def test_encoding_equals_the_library(docs):
    model = pieces.read_model()
    p = SentencePieceProcessor(model_proto=model)
    rows = docs.select("text", pieces.encode(F.col("text"), model, table_size=50).alias("ids"), pieces.encode_checked(F.col("text"), model).alias("x"))
    for r in rows.select("*", pieces.decode(F.col("ids"), model).alias("back")).collect():
        assert r.ids == p.encode(r.text or "") == r.x.ids and r.back == p.decode(r.ids)
        assert r.x.intact == (r.back == (r.text or ""))


def test_shards_are_balanced_and_stable(spark, docs, empty, tmp_path):
    found = sharding.shard_records(docs, 3, str(tmp_path / "map"), slots=64).collect()
    assert len(found) == docs.count()
    for shard in range(3):
        places = sorted(r.position for r in found if r.shard == shard)
        assert places == list(range(len(places)))
    sizes = {s: 10 + s % 7 for s in range(64)}
    three = sharding.rebalance({s: s % 3 for s in sizes}, sizes, 3)
    four = sharding.rebalance(three, sizes, 4)
    loads = Counter()
    for s, shard in four.items():
        loads[shard] += sizes[s]
    assert max(loads.values()) - min(loads.values()) <= 16
    assert sum(three[s] != four[s] for s in sizes) <= 24
    assert sharding.shard_records(empty, 3, str(tmp_path / "none")).count() == 0


def test_quality_counts_and_certificate(spark, docs, empty):
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.judge(docs, labels).collect()}
    lines = quality.block_counts(np.frombuffer(b"a b\n \na b\na b\nc|", np.uint8), np.array([0, 16]))[0]
    assert lines.tolist() == [7, 8, 1, 2, 0] and found[16].n_words == 0 and not found[16].kept
    good, bad = np.zeros(101, int), np.zeros(101, int)
    good[10], bad[60] = 5000, 50
    assert quality.certified_cutoff(good, bad, 0.004, 0.01) == 60
    assert quality.certified_cutoff(good // 100, bad, 0.004, 0.01) is None
    assert quality.judge(empty, labels).count() == 0


def test_small_strata_get_certified_cutoffs(spark):
    """In four languages of 300 good documents each, made-up junk full of symbols goes; two of them have unlabelled documents too."""
    draw, rows = random.Random(6), []
    for lang in ("aa", "bb", "cc", "dd"):
        for i in range(330 if lang < "cc" else 660):
            junk = i % 11 == 0
            rows.append((len(rows), words(draw, 30) + "".join(" #" + "".join(draw.choices("$%|<>", k=6)) for _ in range(10 * junk)), lang, int(not junk) if i < 330 else None))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge(table, table.select("doc_id", "quality")).collect()}
    for lang in ("aa", "bb", "cc", "dd"):
        own = [r for r in rows if r[2] == lang]
        junk = [kept[r[0]] for r in own if "#" in r[1]]
        assert sum(junk) <= 0.1 * len(junk)
        assert sum(not kept[r[0]] for r in own if "#" not in r[1]) <= 0.02 * len(own)


def test_personal_data():
    text = "Ann a.b@mail.example.com, 10.0.0.256 10.0.0.7, 4111 1111 1111 1111 +1 (052) 555-0934 x@y @z.de"
    found = [(k, text[a:b]) for k, a, b in personal.pattern_spans(text)]
    assert found == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (052) 555-0934")]
    windows, tags = personal.labelled_windows([], 3000)
    tagger = Tagger(9)
    tagger.fit(windows, tags, steps=150)
    windows, tags = personal.labelled_windows([], 500, seed=77)
    assert (tagger.decode(windows) == tags).mean() > 0.95
    spans = personal.all_spans([text, "", "plain words " * 50], tagger)
    assert [s[:3] for s in spans[0] if not s[3]] == personal.pattern_spans(text) and spans[1:] == [[], []]
    assert personal.mask("a 10.0.0.7 b", [{"kind": "ip", "start": 2, "end": 10}]) == "a <IP> b"


def test_tagger_learns_from_all_of_a_long_text():
    text = "plain words " * 10_000 + "write to zoe.b@mail.example.com"  # a made-up address
    window = personal.labelled_windows([text], 1)[0][0]
    tail = personal.character_classes(text[-400:]).astype(np.int16).tobytes()
    assert window[window > 0].tobytes() in tail and personal.character_classes("@")[0] in window


def test_page_text():
    html = "<title>t</title><p>a <b>b</b>c<p>d<ul><li>x<li>y</ul><table><tr><td>a<td>bb<tr><td>ccc<td>d</table><div hidden>no</div><script>'</p>'</script>e"
    assert page_text(html) == "a bc\n\nd\n\n- x\n- y\n\na    bb\nccc  d\n\ne"
    assert page_text("") == "" and page_text("<div>" * 3000 + "deep") == "deep"


def test_page_text_of_forms_drawings_and_code():
    assert page_text("<pre>\n<span>a</span>\n<span>  b</span>\n\n<b>c</b></pre>d") == "a\n  b\n\nc\n\nd"
    assert page_text("<p>Note <textarea>\none\n  two</textarea> end") == "Note one\n  two end"
    assert page_text("<textarea><b>x</b> &amp; y</textarea>z") == "<b>x</b> & yz"
    assert page_text("<p>Pick <select><option>red<option>blue</select> now") == "Pick\nred\nblue\nnow"
    drawing = "<svg><title>t</title><defs><text>no</text></defs><path d='M0'/>no<g><text>Jan</text><text>Feb <tspan>9</tspan></text></g></svg>"
    assert page_text(f"a{drawing}b") == "a\nJan\nFeb 9\nb"

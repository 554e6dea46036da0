"""Quality rules whose cutoffs are certified on labelled documents.

A rule rejects a document whose value reaches a cutoff. Per stratum, the cutoffs of all
rules stand in one order, and are taken together from the first one on: an exact binomial
test on good documents must show that few of them go by any rule. The first failure ends the
sequence, so its length needs no correction; only strata share the error probability. Of the
certified sequences, the one that rejects most bad documents is used, or none if no bad
document would go. The order comes from documents that the test does not use: bad ones, and
unlabelled ones or, where these are few, a fifth of the good ones.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.blocks import BYTE_VALUES, NOT_SPACE, byte_table, mixed, per_text, span_hashes, sums_between, text_blocks, word_spans
from ferry.llm.ftrl import held_out
from ferry.llm.storage import written

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = byte_table(*((ord(c), ord(c)) for c in "#*$%&|<>"))
_NOT_NEWLINE = ~byte_table((10, 10))
REPEAT_WINDOW = 5
#: Steps of the grid of cutoffs; a value of 1 or more falls into the last one.
GRID = 100
#: Of the good documents of a stratum, at most this share may go, all rules together, with this confidence.
FALSE_REJECTION = 0.02
CONFIDENCE = 0.95


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which have occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order[:-1][same]] = twice[order[1:][same]] = again[order[1:][same]] = True
    return twice, again


def block_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The counts of COUNTS for each text of a block."""
    starts, ends, words = word_spans(data, bounds, NOT_SPACE)
    values = BYTE_VALUES[data]
    inside = np.zeros(len(data), np.int64)
    inside[:] = NOT_SPACE[data] & ((data & 0xC0) != 0x80)
    hashes, text = span_hashes(values, starts, ends), per_text(words)
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes) >= REPEAT_WINDOW:
        at = np.arange(len(hashes) - REPEAT_WINDOW + 1)
        at = at[text[at] == text[at + REPEAT_WINDOW - 1]]
        keys = mixed(span_hashes(hashes, at, at + REPEAT_WINDOW) + text[at].astype(np.uint64))
        at = at[_repeated(keys)[0]]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + REPEAT_WINDOW, -1)
    line_starts, line_ends, lines = word_spans(data, bounds, _NOT_NEWLINE)
    line_text = per_text(lines)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_keys = mixed(span_hashes(values, line_starts, line_ends)[with_word] + line_text[with_word].astype(np.uint64))
    return np.stack(
        [
            np.diff(words), sums_between(inside, bounds), sums_between(_SYMBOLS[data].astype(np.int64), bounds),
            np.bincount(line_text[with_word][_repeated(line_keys)[1]], minlength=len(bounds) - 1),
            sums_between((np.cumsum(covered[:-1]) > 0).astype(np.int64), words),
        ],
        axis=1,
    )


def _counts(texts: pa.Array) -> pa.Array:
    found = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *(block_counts(*b) for b in text_blocks(texts))])
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in found.T], list(COUNTS))


#: What each rule measures, from 0 (good) to 1 (bad).
RULES = {
    "long_words": "least(1, word_chars / greatest(n_words, 1) / 40)",
    "short_words": "1 - least(1, word_chars / greatest(n_words, 1) / 10)",
    "symbols": "least(1, n_symbols / greatest(word_chars, 1))",
    "repeated_lines": "least(1, 10 * n_dup_lines / greatest(n_words, 1))",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}


def binomial_tail(k: int, n: int, p: float) -> float:
    """The probability of at most k successes among n."""
    if k >= n:
        return 1.0
    terms = [
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
        for i in range(k + 1)
    ]
    top = max(terms)
    return min(1.0, math.exp(top) * sum(math.exp(t - top) for t in terms))


def certified_cutoff(good: np.ndarray, bad: np.ndarray, share: float, error: float) -> int | None:
    """The step from which on documents go, given the good and bad ones at each step."""
    n, best, most = int(good.sum()), None, 0
    for step in range(len(good) - 1, 0, -1):
        gone = int(good[step:].sum())
        if gone > share * n or binomial_tail(gone, n, share) > error:
            break
        if bad[step:].sum() > most:
            best, most = step, bad[step:].sum()
    return best


def cutoff_order(bad: np.ndarray, others: np.ndarray) -> list[tuple[int, int]]:
    """Cutoffs as rule and step, given documents per rule and step: first those that take many bad ones for each other one."""
    bad_gone, others_gone = (x[:, ::-1].cumsum(axis=1)[:, ::-1] for x in (bad, others))
    gain = bad_gone / (others_gone / max(1, others[0].sum()) + FALSE_REJECTION)
    return sorted(((r, s) for r, s in np.argwhere(bad_gone).tolist() if s), key=lambda c: (-gain[c], -c[1], c[0]))


def order_levels(order: list[tuple[int, int]]) -> np.ndarray:
    """Per rule and step, how early in the order a cutoff takes it: its length for the first one, 0 for never."""
    levels = np.zeros((len(RULES), GRID + 1), np.int64)
    for level, cutoff in enumerate(reversed(order), 1):
        levels[cutoff] = level
    return np.maximum.accumulate(levels, axis=1)


def _cutoffs(found: DataFrame, labelled: DataFrame, passed: Column) -> list[tuple]:
    """Per stratum with labels, the certified cutoff of each rule or None."""
    stacked = F.explode(F.array(*[F.struct(F.lit(i).alias("rule"), F.col(f"at_{r}").alias("step")) for i, r in enumerate(RULES)]))
    rows = found.where(passed).select("stratum", F.lit("all").alias("part"), stacked.alias("r"))
    rows = rows.union(labelled.where(passed).select("stratum", "part", stacked.alias("r")))
    steps: dict[str, dict[str, np.ndarray]] = {}
    for s, part, r, n in rows.groupBy("stratum", "part", "r").count().collect():
        parts = steps.setdefault(s, {p: np.zeros((len(RULES), GRID + 1), np.int64) for p in ("all", "bad", "good", "aside")})
        parts[part][r.rule, r.step] += n
    orders, tested = {}, {}
    for s, x in steps.items():
        unlabelled = x["all"] - x["bad"] - x["good"] - x["aside"]
        enough = unlabelled[0].sum() >= x["aside"][0].sum()
        orders[s] = cutoff_order(x["bad"], unlabelled if enough else x["aside"])
        tested[s] = ("good", "aside") if enough else ("good",)

    levels = found.sparkSession.createDataFrame([(s, order_levels(o).tolist()) for s, o in orders.items()], "stratum string, levels array<array<int>>")
    level = F.greatest(*[F.col("levels")[i][F.col(f"at_{r}")] for i, r in enumerate(RULES)])
    places: dict[str, np.ndarray] = {}
    judged = labelled.where((F.col("part") != "bad") | passed).join(F.broadcast(levels), "stratum")
    for s, part, at, n in judged.groupBy("stratum", "part", level.alias("level")).count().collect():
        counts = places.setdefault(s, np.zeros((2, len(orders[s]) + 1), np.int64))
        if part == "bad" or part in tested[s]:
            counts[int(part != "bad"), at] += n
    out = []
    for s, (bad, good) in places.items():
        last = certified_cutoff(good, bad, FALSE_REJECTION, (1 - CONFIDENCE) / len(places))
        used = orders[s][: len(orders[s]) - last + 1] if last else []
        out.append((s, *(min((step for rule, step in used if rule == i), default=None) for i in range(len(RULES)))))
    return out


def judge(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", stratum: str = "lang", label: str = "quality") -> DataFrame:
    """One row per document: its key, COUNTS, ``base_failed``, ``kept`` and ``rejected_by``, the rules against it.

    Documents of fewer than 10 words, or with over a fifth of their words in repeated
    windows, fail the base rule. A null text has no words. A null stratum is one of its
    own; one with too few labels for a certificate has no cutoffs.
    """
    counts = F.arrow_udf(_counts, f"struct<{','.join(f'{c}:long' for c in COUNTS)}>")
    found = docs.select(F.col(key), F.coalesce(F.col(stratum), F.lit("")).alias("stratum"), counts(F.col(text)).alias("x"))
    steps = [F.floor(F.expr(rule) * GRID + 1e-9).cast("int").alias(f"at_{name}") for name, rule in RULES.items()]
    found = written(found.select(key, "stratum", "x.*").select("*", *steps), "counts")

    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.min(label).alias("label"))
    part = F.when(F.col("label") == 0, "bad").when(held_out(F.col(key)), "aside").otherwise("good")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    cutoffs = _cutoffs(found, found.join(known, key).withColumn("part", part), ~failed)
    cutoffs = docs.sparkSession.createDataFrame(cutoffs, "stratum string, " + ", ".join(f"cut_{r} int" for r in RULES))
    against = F.array_compact(F.array(*[F.when(F.col(f"at_{r}") >= F.col(f"cut_{r}"), F.lit(r)) for r in RULES]))
    return found.join(cutoffs, "stratum", "left").select(
        key, *COUNTS, failed.alias("base_failed"), (~failed & (F.size(against) == 0)).alias("kept"), against.alias("rejected_by")
    )

"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Exact patterns give the base spans. A character tagger, trained on labelled spans, adds
what is written in other ways, such as numbers without a country code. Every such span
has a digit or an @, so only windows around those are tagged. Windows overlap, and each
character takes its tag from the window in which it lies deepest.

A tagged span counts if the tagger is sure of it and it meets the rule of its kind: card
numbers have their check digit, phone numbers 9 to 15 digits in groups. So dates, times, ranges of
years or pages, and long numbers that are nobody's stay as they are.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.ftrl import bounded_sample
from ferry.llm.tagger import Tagger, character_classes

KINDS = ("email", "ip", "card", "phone")
WINDOW, STEP = 64, 32
#: Texts whose passages surround the labelled spans that the tagger learns from.
SAMPLE = 400
#: Batches that the tagger is trained on.
STEPS = 300
#: The least mean probability of a tagged span's characters.
SURE = 0.8
SPANS = "array<struct<kind:string,start:int,end:int,added:boolean>>"
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_DIALLED = re.compile(r"[(+]?[0-9][0-9 ().\-/\xa0]*[0-9]")
_MAILBOX = re.compile(r"[^\s@]+@[^\s@]+")

Span = tuple[str, int, int]


def _emails(text: str) -> list[Span]:
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        end = domain.end() if domain else at + 1
        at = text.find("@", end)
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * d - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """The base spans by kind and place; ends are exclusive, in code points."""
    found = _emails(text)
    if _SIGN.search(text) is None:
        return found
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def _tags(length: int, spans: list[Span]) -> np.ndarray:
    """Tag 2k + 1 begins a span of kind k, 2k + 2 continues it."""
    out = np.zeros(length, np.int8)
    for kind, start, end in spans:
        if not out[start:end].any():
            out[start:end] = 2 * KINDS.index(kind) + 2
            out[start] -= 1
    return out


def meets_rule(kind: str, span: str) -> bool:
    """Whether a span written in any way can be of its kind."""
    digits = "".join(c for c in span if "0" <= c <= "9")
    if kind == "email":
        return _MAILBOX.fullmatch(span) is not None
    if kind == "ip":
        return len(parts := span.split(".")) == 4 and all(p.isdecimal() and int(p) <= 255 for p in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15 and not span.isdecimal() and _DIALLED.fullmatch(span) is not None


def _made_up(draw: random.Random) -> tuple[str, str | None]:
    """A made-up address or number in one of many forms, or with no kind a number that is nobody's."""

    def digits(n: int) -> str:
        return "".join(draw.choice("0123456789") for _ in range(n))

    kind = draw.choice([*KINDS, "phone", None, None, None, None])
    if kind == "email":
        name = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(draw.randint(3, 9)))
        return draw.choice(["{}@mail{}.example.com", "{}.{}@example.org", "{}_{}@host.example.net", "{}.{}@localhost"]).format(name, digits(2)), kind
    if kind == "ip":
        return ".".join(str(draw.randint(1, 255)) for _ in range(4)), kind
    if kind == "card":
        body = draw.choice("3456") + digits(14)
        number = body + next(e for e in "0123456789" if passes_luhn(body + e))
        return draw.choice([".", "  ", " - ", "/", " ", "-", ""]).join(number[i : i + 4] for i in range(0, 16, 4)), kind
    if kind == "phone":
        form = draw.choice(["+1 ({}) {}-{}", "({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "+44 {} {} {}", "0{} {} {}", "0{}/{}{}"])
        return form.format(digits(3), digits(3), digits(4)), kind
    year, day, month, page = draw.randint(1500, 2090), draw.randint(1, 28), draw.randint(1, 12), draw.randint(1, 1900)
    clock = f"{draw.randint(0, 23):02}:{draw.randint(0, 59):02}"
    return draw.choice([
        f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{month}/{day}/{year}", f"{year}-{month:02}-{day:02}T{clock}:{digits(2)}",
        f"{year}-{month:02}-{day:02} {clock}", f"{year}-{year + draw.randint(1, 40)}", f"pp. {page}-{page + draw.randint(1, 90)}", clock,
        f"ISBN 978-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}", f"978{digits(10)}", digits(draw.randint(5, 19)), f"{digits(3)},{digits(3)}.{digits(2)}",
        f'token = "{"".join(draw.choice("0123456789abcdef") for _ in range(40))}"', f"version {digits(1)}.{digits(1)}.{digits(2)}", f"in {year}",
        f"{digits(3)}%", f"{digits(2)}.{digits(2)}", f"no. {digits(5)}",
    ]), None


def labelled_windows(texts: list[str], size: int = 12000, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Windows and tags: passages of the texts with made-up data put in, or with their own spans as they are."""
    draw = random.Random(seed)
    own = [np.fromiter((m.start() for m in _SIGN.finditer(t)), np.int64) for t in texts]
    ends = np.cumsum([0, *map(len, own)])
    plain = [t for t in texts if len(t) > WINDOW] or ["The words of a text stand here. " * 8]
    windows, tags = np.zeros((size, WINDOW), np.int16), np.zeros((size, WINDOW), np.int8)
    for i in range(size):
        if ends[-1] and i % 4 == 0:
            pick = draw.randrange(int(ends[-1]))
            row = int(np.searchsorted(ends, pick, "right")) - 1
            text, at = texts[row], int(own[row][pick - ends[row]])
            left = max(0, at - 3 * WINDOW)
            text, at = text[left : at + 3 * WINDOW], at - left
            spans = pattern_spans(text)
        else:
            text = draw.choice(plain)
            cut = draw.randrange(len(text) - WINDOW)
            text = _SIGN.sub("", text[cut : cut + WINDOW])
            at, (what, kind) = text.rfind(" ", 0, draw.randint(1, WINDOW)) + 1, _made_up(draw)
            text = f"{text[:at]}{what}{draw.choice([' ', ' ', ', ', '. ', ')'])}{text[at:]}"
            spans = [(kind, at, at + len(what))] if kind else []
        start = max(0, at - draw.randrange(WINDOW - 8))
        part = character_classes(text[start : start + WINDOW])
        windows[i, : len(part)] = part
        tags[i, : len(part)] = _tags(len(text), spans)[start : start + WINDOW]
    return windows, tags


def train(docs: DataFrame, text: str = "text", key: str = "doc_id", sample: int = SAMPLE) -> Tagger:
    """A tagger for the passages of these documents; ``key`` only draws the sample."""
    rows = bounded_sample(docs.where(F.col(text).isNotNull()), key, sample).select(text).toPandas()
    tagger = Tagger(2 * len(KINDS) + 1)
    tagger.fit(*labelled_windows(sorted(rows[text])), steps=STEPS)
    return tagger


def _window_starts(text: str) -> list[int]:
    """Starts, on a grid, of the two windows that hold each digit or @."""
    cells, sign = set(), _SIGN.search(text)
    while sign:
        cell = sign.start() // STEP
        cells.update((max(0, cell - 1), cell))
        sign = _SIGN.search(text, (cell + 1) * STEP)
    return [c * STEP for c in sorted(cells)]


def tagged_spans(texts: list[str], tagger: Tagger, batch: int = 1024, sure: float = SURE) -> list[list[Span]]:
    """Spans that the tagger is sure of in each text, its windows reconciled over the whole text."""
    at = [(i, s) for i, t in enumerate(texts) for s in _window_starts(t)]
    tags = {i: np.zeros(len(texts[i]) + 2 * WINDOW, np.int8) for i, _ in at}
    chances = {i: np.zeros(len(texts[i]) + 2 * WINDOW) for i, _ in at}
    inner = []
    for a in range(0, len(at), batch):
        windows = np.zeros((len(at[a : a + batch]), WINDOW), np.int16)
        for row, (i, s) in zip(windows, at[a : a + batch]):
            classes = character_classes(texts[i][s : s + WINDOW])
            row[: len(classes)] = classes
        decoded, likely = np.where(windows > 0, tagger.decode(windows), 0), np.ones(windows.shape)
        some = decoded.any(axis=1)
        likely[some] = tagger.probabilities(windows[some], decoded[some])
        for (i, s), found, chance in zip(at[a : a + batch], decoded, likely):
            tags[i][s : s + WINDOW], chances[i][s : s + WINDOW] = found, chance
            middle = slice(STEP // 2 if s else 0, WINDOW - STEP // 2)
            inner.append((i, s + middle.start, found[middle], chance[middle]))
    for i, s, found, chance in inner:  # a character lies deepest in the window whose middle half holds it
        tags[i][s : s + len(found)], chances[i][s : s + len(found)] = found, chance
    spans: list[list[Span]] = [[] for _ in texts]
    for i, found in tags.items():
        for start in np.flatnonzero(found % 2):
            end = start + 1
            while found[end] == found[start] + 1:
                end += 1
            if chances[i][start:end].mean() >= sure:
                spans[i].append((KINDS[found[start] // 2], int(start), int(end)))
    return spans


def all_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int, bool]]]:
    """Base spans, and tagged ones that touch none of them, by kind and place."""
    out = []
    for text, tagged in zip(texts, tagged_spans(texts, tagger)):
        base = pattern_spans(text)
        added = [
            s for s in tagged
            if meets_rule(s[0], text[s[1] : s[2]]) and not any(s[1] < b[2] and b[1] < s[2] for b in base)
        ]
        spans = [(*s, False) for s in base] + [(*s, True) for s in added]
        out.append(sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))
    return out


def find(text: Column, tagger: Tagger) -> Column:
    """All spans of a text, by kind and place; ``added`` marks those of the tagger. None for null."""

    def spans(texts: pa.Array) -> pa.Array:
        rows = []
        for i in range(0, len(texts), 2000):
            rows += all_spans([t.as_py() or "" for t in texts[i : i + 2000]], tagger)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("added", pa.bool_())])
        return pa.array([[dict(zip(("kind", "start", "end", "added"), s)) for s in row] for row in rows], pa.list_(kind))

    return F.arrow_udf(spans, SPANS)(text)


def mask(text: str, spans: list[dict]) -> str:
    """The text with each span, or run of overlapping spans, replaced by the name of its kind."""
    out, end = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= end:
            out += [text[end : s["start"]], f"<{s['kind'].upper()}>"]
        end = max(end, s["end"])
    return "".join([*out, text[end:]])


def redact(text: Column, spans: Column) -> Column:
    """The text without its spans; null stays null."""

    def masked(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([mask(t.as_py(), s.as_py()) if len(s) else t.as_py() for t, s in zip(texts, found)], pa.string())

    return F.arrow_udf(masked, "string")(text, F.coalesce(spans, F.array().cast(SPANS)))

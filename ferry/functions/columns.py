"""Column expressions: name folding, change codes, artifact names, time spans.

Dataset and replica names are compared ignoring case everywhere, so every
operator folds them with :func:`fold` before joining or grouping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Case-folded name, the form used for every name comparison."""
    return F.lower(_c(c))


def fold_trim(c: str | Column) -> Column:
    """Case-folded name with surrounding spaces removed."""
    return F.lower(F.trim(_c(c)))


def op_code(c: str | Column = "op") -> Column:
    """Change code as ``U`` or ``D``; null for anything else."""
    code = F.upper(F.trim(_c(c)))
    return F.when(code.isin("U", "D"), code)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds, fractions kept (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / 1e6


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in minutes, fractions kept."""
    return seconds_between(start, end) / 60.0


def artifact_file_name(db: str | Column, at: str | Column, kind: str | Column) -> Column:
    """Backup file name: ``<db>_<yyyyMMdd><seconds since midnight, 6 digits>.<kind>``.

    The suffix counts whole seconds since midnight, not ``HHmmss``; a backup
    of ``db`` at 2024-01-01 13:05:09.9 of kind ``trn`` is ``db_20240101047109.trn``.
    """
    at = _c(at)
    seconds = F.timestamp_diff("SECOND", F.to_timestamp_ntz(F.to_date(at)), at)
    return F.concat(
        _c(db), F.lit("_"), F.date_format(at, "yyyyMMdd"),
        F.lpad(seconds.cast("string"), 6, "0"), F.lit("."), _c(kind),
    )


def like_whole(c: str | Column, pattern: str, escape: str = "!") -> Column:
    """Case-insensitive SQL LIKE over the whole value.

    ``%`` matches any run of characters and ``_`` one character; every other
    character, the backslash included, is literal. The pattern is rewritten
    with ``escape`` as the escape character so that a backslash in a server
    name is never read as an escape.
    """
    out = []
    for ch in pattern.lower():
        if ch in "%_":
            out.append(ch)
        elif ch == escape:
            out.append(escape + ch)
        else:
            out.append(ch)
    return F.like(F.lower(_c(c)), F.lit("".join(out)), F.lit(escape))
